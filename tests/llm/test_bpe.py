import hashlib
import json
import random
import sys

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models

from stockwright.llm import bpe, queries
from stockwright.llm.merges import MergeTable
from stockwright.llm.pretokenizer import CHAR_TO_BYTE
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
)

TEXT_FRAGMENTS = [
    *" \n\t\x1c\x85\u00a0\u2003\u3000'sStT1٣.!<|>éΣİ\u0301😀漢",
    "'ll",
    "the",
    "  ",
    "<|endoftext|>",
    "<|startoftext|>",
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_encoding_matches_tokenizers_library(tokenizer_dir, name):
    rng = random.Random(1)
    characters = [
        chr(code_point)
        for code_point in range(min(sys.maxunicode, 0x1FFFF))
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 12))) for _ in range(5000)
    ]
    texts += [
        " ".join(f"a{character}\u0323b" for character in characters[start::97])
        for start in range(97)
    ]
    texts += ["a" * 3001, "!" * 777, generate_text(rng, 2000).replace(" ", "")]
    reference = Tokenizer.from_file(str(tokenizer_dir / name))
    vocabulary = bpe.Vocabulary.load(tokenizer_dir / name)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    encoded = vocabulary.encode(pa.array(texts))["token_ids"]
    assert [
        text
        for text, ids, expected_ids in zip(texts, encoded.to_pylist(), expected)
        if ids != expected_ids
    ] == []
    assert vocabulary.decode(encoded)["decoded"] == [
        reference.decode(ids, skip_special_tokens=False) for ids in expected
    ]


@pytest.mark.parametrize("seed", range(20))
def test_random_merge_tables_including_unreachable_tokens(seed):
    rng = random.Random(seed)
    token_to_id = dict(CHAR_TO_BYTE)
    merges = []
    tokens = ["a", "b"]
    while len(merges) < 25:
        left, right = rng.choices(tokens, k=2)
        if left + right not in token_to_id and len(left + right) < 7:
            token_to_id[left + right] = len(token_to_id)
            merges.append((left, right))
            tokens.append(left + right)
    reference = models.BPE(token_to_id, merges)
    merge_table = MergeTable.of(token_to_id, merges, "")
    words = [
        "".join(rng.choices("ab", k=rng.randint(1, 14))) for _ in range(300)
    ] + tokens
    token_ids, bounds = merge_table.encode(pa.array(words))
    assert [part.tolist() for part in np.split(token_ids, bounds[1:-1])] == [
        [t.id for t in reference.tokenize(w)] for w in words
    ]

    reachable = [token for token in tokens if len(reference.tokenize(token)) == 1]
    pairs = [(left, right) for left in reachable for right in reachable]
    is_compatible = merge_table.compatible(
        *np.array([(token_to_id[left], token_to_id[right]) for left, right in pairs]).T
    )
    assert is_compatible.tolist() == [
        tuple(t.value for t in reference.tokenize("".join(pair))) == pair
        for pair in pairs
    ]


def test_byte_level_vocabulary_round_trips(spark, tokenizer_dir):
    vocabulary = bpe.Vocabulary.load(tokenizer_dir / "byte_bpe_50k.json")
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(2), 300_000)]
    rows = collect_sorted_by_id(
        bpe.decode(
            bpe.encode(create_documents_df(spark, texts), vocabulary), vocabulary
        ).drop("token_ids")
    )
    assert [row.decoded for row in rows] == [text or "" for text in texts]


def test_decode_skips_null_and_unknown_token_ids(spark, word_vocabulary):
    df = spark.createDataFrame(
        [(0, None), (1, []), (2, [None, -1, 49407, 10**6, 0])],
        "doc_id int, token_ids array<int>",
    )
    assert [
        row.decoded for row in collect_sorted_by_id(bpe.decode(df, word_vocabulary))
    ] == ["", "", "<|endoftext|> !"]


def test_load_rejects_unsupported_tokenizer_config(tokenizer_dir, tmp_path):
    config = json.loads((tokenizer_dir / "word_bpe_49k.json").read_text())
    (tmp_path / "other.json").write_text(
        json.dumps({**config, "normalizer": {"type": "StripAccents"}})
    )
    with pytest.raises(ValueError, match="StripAccents"):
        bpe.Vocabulary.load(tmp_path / "other.json")


def test_round_trip_report_matches_tokenizers_library(
    spark, corpus_dir, corpus, tokenizer_dir
):
    reference = Tokenizer.from_file(str(tokenizer_dir / "word_bpe_49k.json"))
    expected = []
    for text in corpus["text"]:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                len(ids),
                *(hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs),
            )
        )
    assert [
        tuple(row)[1:]
        for row in collect_sorted_by_id(queries.bpe_round_trip(spark, corpus_dir))
    ] == expected
