"""Tokenizer steps that run before BPE merging: special token handling, normalisation and word splitting."""

import json
import unicodedata
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

from stockwright.llm.arrays import (
    to_binary_array,
    sizes_to_bounds,
    flatten_bytes,
    factorize,
)
from stockwright.llm.words import NOT_SPACE, byte_class

# Byte-level vocabularies map visible Latin-1 bytes to themselves, and the rest to code points from U+0100 upwards.
_NON_PRINTABLE_BYTES = [
    value for value in range(256) if value == 0x20 or not chr(value).isprintable()
]
CHAR_TO_BYTE = {
    chr(
        256 + _NON_PRINTABLE_BYTES.index(value)
        if value in _NON_PRINTABLE_BYTES
        else value
    ): value
    for value in range(256)
}

# The default split pattern of a byte-level pre-tokenizer, used unless ``use_regex`` is false.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Every non-ASCII whitespace character has one of these as its second-to-last UTF-8 byte.
_MULTIBYTE_SPACE_PENULTIMATE_BYTES = byte_class(rb"[\xC2\x80\x81\x9A]")


def split_phrases(texts: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray]:
    """Split texts into phrases where whitespace begins, and deduplicate them so that each is encoded only once.

    No word crosses a split. Returns each phrase's ID, the distinct phrases, and each text's bounds within the IDs.
    """
    data, bounds = flatten_bytes(texts)
    is_non_space = NOT_SPACE.take(data)
    space_starts = np.flatnonzero(is_non_space[:-1] & ~is_non_space[1:]) + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        space_starts[~_MULTIBYTE_SPACE_PENULTIMATE_BYTES[data[space_starts - 2]]]
    ] = True
    is_boundary[bounds] = True
    phrase_bounds = np.flatnonzero(is_boundary)
    phrase_ids, distinct_phrases = factorize(to_binary_array(data, phrase_bounds))
    return (
        phrase_ids,
        distinct_phrases.cast(pa.large_string()).to_numpy(False).tolist(),
        np.searchsorted(phrase_bounds, bounds),
    )


class Pretokenizer:
    """Splits phrases into words according to a ``tokenizer.json`` config."""

    def __init__(self, config: dict):
        added_tokens = config["added_tokens"]
        has_unsupported_option = any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
        if has_unsupported_option or any(
            regex.search(r"\s", token["content"]) for token in added_tokens
        ):
            raise ValueError(
                "Added tokens that hold, strip or need white space are not supported."
            )
        if config["normalizer"] and any(token["normalized"] for token in added_tokens):
            raise ValueError("Added tokens that are normalised are not supported.")
        self._special_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._specials = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        pattern, drops_whitespace = _split_pattern(
            _get_config_steps(config["pre_tokenizer"], "pretokenizers")
        )
        self._pattern = regex.compile(pattern)
        steps = _get_config_steps(config["normalizer"], "normalizers")
        self._normalizers = [
            _build_normalizer(step)
            for step in steps
            if not (drops_whitespace and _is_whitespace_collapse(step))
        ]
        empty_model_config = {
            "added_tokens": [],
            "post_processor": None,
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._without_vocabulary = json.dumps(config | empty_model_config)

    def split(self, texts: list[str]) -> tuple[list[str | int], np.ndarray]:
        """Return the flattened words of all texts, with special tokens as IDs, and each text's bounds within them."""
        joined_text = "".join(texts)
        newer_chars = {
            char
            for char in set(joined_text)
            if unicodedata.ucd_3_2_0.category(char) == "Cn"
        }
        split_fn = self._words
        if newer_chars:
            split_fn = partial(
                self._any_words,
                newer_chars,
                Tokenizer.from_str(self._without_vocabulary),
            )
        if self._specials.search(joined_text):
            split_fn = partial(self._with_specials, split_fn)
        words_per_text = list(map(split_fn, texts))
        return [word for words in words_per_text for word in words], sizes_to_bounds(
            np.fromiter(map(len, words_per_text), np.int64)
        )

    def _words(self, text: str) -> list[str]:
        for normalise in self._normalizers:
            text = normalise(text)
        return self._pattern.findall(text)

    def _any_words(
        self, newer_chars: set[str], tokenizer: Tokenizer, text: str
    ) -> list[str]:
        """Split a text, falling back to ``tokenizers`` if it has newer characters, on which Unicode tables disagree."""
        if newer_chars.isdisjoint(text):
            return self._words(text)
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            token_to_bytes(word).decode()
            for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]

    def _with_specials(
        self, split_fn: Callable[[str], list[str]], text: str
    ) -> list[str | int]:
        parts = enumerate(self._specials.split(text))
        return [
            word
            for i, part in parts
            for word in ([self._special_ids[part]] if i % 2 else split_fn(part))
        ]


def token_to_bytes(token: str) -> bytes:
    """Decode a token from a byte-level vocabulary to its raw bytes."""
    return bytes(map(CHAR_TO_BYTE.__getitem__, token))


def _get_config_steps(config: dict | None, steps_key: str) -> list[dict]:
    return config.get(steps_key, [config]) if config else []


def _split_pattern(steps: list[dict]) -> tuple[str, bool]:
    """Return the regex that matches a word, and whether the split drops whitespace."""
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False} as step] if step.get(
            "use_regex", True
        ):
            return _BYTE_LEVEL_PATTERN, False
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if not regex.search(
            r"\s", "".join(regex.findall(pattern, " a 1 . \n a\n1\n.\n"))
        ):
            return pattern, True
    raise ValueError(
        "Only byte-level pre-tokenizers are supported, alone or after a split that drops white space."
    )


def _is_whitespace_collapse(step: dict) -> bool:
    return step == {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}


def _build_normalizer(step: dict) -> Callable[[str], str]:
    if step["type"] in ("NFC", "NFD"):
        return partial(unicodedata.normalize, step["type"])
    if step["type"] == "Lowercase":
        # The tokenizers library lower-cases one character at a time, so a word-final sigma gets no special handling.
        return lambda text: text.replace("Σ", "σ").lower()
    raise ValueError(f"The normaliser {step['type']} is not supported.")
