import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stockwright.llm.bpe import Vocabulary


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    return (
        pq.read_table(f"{corpus_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )


@pytest.fixture(scope="session")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def word_vocabulary(tokenizer_dir):
    return Vocabulary.load(tokenizer_dir / "word_bpe_49k.json")
