"""Byte-pair encoding and decoding of a corpus with a byte-level ``tokenizer.json`` vocabulary. Requires no shuffle."""

import json
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.llm.arrays import sizes_to_bounds, to_list_array, concat_ranges
from stockwright.llm.frames import (
    ColumnBatch,
    make_batch_udf,
    sanitized_text,
    with_struct_fields,
)
from stockwright.llm.merges import MergeTable
from stockwright.llm.pretokenizer import (
    CHAR_TO_BYTE,
    Pretokenizer,
    split_phrases,
    token_to_bytes,
)

# Each distinct word is encoded once per batch, so larger batches save work.
_BATCH_BYTES = 4 << 20

_ENCODED_SCHEMA = "n_tokens bigint, token_ids array<int>"
_DECODED_SCHEMA = "decoded string"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file, indexed for encoding and decoding. Its size does not depend on the corpus."""

    pretokenizer: Pretokenizer
    merges: MergeTable
    spellings: pa.Array
    separator: bytes

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        """Load a tokenizer file. Raises ``ValueError`` for unsupported settings that would change the encoding."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        decoder = (config["decoder"] or {}).get("type")
        unsupported = [
            name
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
            if model.get(name)
        ]
        if model["type"] != "BPE" or unsupported or decoder not in (None, "ByteLevel"):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary.")
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        id_to_token = {token_id: token for token, token_id in model["vocab"].items()}
        id_to_token |= {
            token["id"]: token["content"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            token_id: (
                token_to_bytes(token)
                if decoder and CHAR_TO_BYTE.keys() >= set(token)
                else token.encode()
            )
            for token_id, token in id_to_token.items()
        }
        return cls(
            Pretokenizer(config),
            MergeTable.of(
                model["vocab"], merges, model.get("end_of_word_suffix") or ""
            ),
            pa.array(map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()),
            b"" if decoder else b" ",
        )

    def encode(self, texts: pa.Array) -> ColumnBatch:
        phrase_ids, distinct_phrases, text_bounds = split_phrases(texts)
        words, phrase_bounds = self.pretokenizer.split(distinct_phrases)
        special_ids = [word for word in set(words) if isinstance(word, int)]
        word_to_id = {special_id: index for index, special_id in enumerate(special_ids)}
        word_ids = np.array(
            [word_to_id.setdefault(word, len(word_to_id)) for word in words], np.int64
        )
        tokens, bounds = self.merges.encode(
            pa.array(list(word_to_id)[len(special_ids) :], pa.large_string())
        )
        tokens = np.concatenate(
            [np.array(special_ids, np.int32), tokens.astype(np.int32)]
        )
        bounds = np.concatenate(
            [np.arange(len(special_ids)), len(special_ids) + bounds]
        )
        for ids, outer_bounds in ((word_ids, phrase_bounds), (phrase_ids, text_bounds)):
            sizes = np.diff(bounds)[ids]
            tokens = tokens[concat_ranges(bounds[ids], sizes)]
            bounds = sizes_to_bounds(sizes)[outer_bounds]
        return {
            "n_tokens": np.diff(bounds),
            "token_ids": pa.ListArray.from_arrays(bounds, tokens),
        }

    def decode(self, token_ids: pa.Array) -> ColumnBatch:
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        rows = np.repeat(
            np.arange(len(token_ids)), pc.list_value_length(token_ids).fill_null(0)
        )
        in_vocab = (ids >= 0) & (ids < len(self.spellings))
        in_vocab[in_vocab] = self.spellings.is_valid().to_numpy(False)[ids[in_vocab]]
        tokens = to_list_array(
            self.spellings.take(ids[in_vocab]), rows[in_vocab], len(token_ids)
        )
        joined = pc.binary_join(tokens, self.separator)
        return {
            "decoded": [data.decode(errors="replace") for data in joined.to_pylist()]
        }


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each text, adding ``token_ids`` and ``n_tokens`` columns. Null or empty texts produce no tokens.

    Special tokens that appear literally in a text map to their ids. None are added, and there is no truncation or padding.
    """
    return with_struct_fields(
        docs,
        make_batch_udf(vocabulary.encode, _ENCODED_SCHEMA, _BATCH_BYTES)(
            sanitized_text()
        ),
    )


def decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column. Null and unknown ids are skipped; a null list is treated as empty.

    A byte-level decoder restores the original text, with U+FFFD where the ids cover only part of a character.
    A vocabulary without a decoder returns the token strings joined by spaces.
    """
    return with_struct_fields(
        docs, make_batch_udf(vocabulary.decode, _DECODED_SCHEMA)(F.col("token_ids"))
    )


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply ``encode`` and then ``decode`` in a single UDF, using one Python worker per task instead of two."""

    def round_trip(texts: pa.Array) -> ColumnBatch:
        encoded = vocabulary.encode(texts)
        return {**encoded, **vocabulary.decode(encoded["token_ids"])}

    return with_struct_fields(
        docs,
        make_batch_udf(
            round_trip, f"{_ENCODED_SCHEMA}, {_DECODED_SCHEMA}", _BATCH_BYTES
        )(sanitized_text()),
    )
