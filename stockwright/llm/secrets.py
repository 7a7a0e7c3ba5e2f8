"""Detect and redact passwords, keys and tokens using native Spark expressions, without a shuffle.

Three regex patterns match known secret formats. An entropy scan also flags random-looking strings.
"""

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.llm.frames import sanitized_text, with_struct_fields
from stockwright.llm.spans import let, find_match_spans, replace_spans

# Known secret formats: a value assigned to a sensitive name, an AWS access key ID, and a long hex string.
SECRET_PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
}
_MIN_ASSIGNED_LENGTH = 8

# A word must have a vowel and no run of five consonant sounds. Two-letter words are limited to common ones.
_CONSONANT_CLUSTER = "(?>sch|[cgpst]h|ng|ck|[b-df-hj-np-tv-xz]){5}"
_WORD = (
    rf"(?=[A-Z]?[a-z]*[aeiouy]|[AEIOUY])(?![A-Z]?[a-z]*{_CONSONANT_CLUSTER})[A-Za-z][a-z]{{2,}}+"
    rf"|(?=[A-Z]*[AEIOUY](?![a-z]))(?![A-Z]*{_CONSONANT_CLUSTER.upper()})[A-Z]{{3,}}(?![a-z])"
    r"|(?:[Aa][nst]|[Bb]y|[Ii][dfnst]|[Oo][fnr]|[DNTdnt]o|[Uu]p)(?![a-z])"
)
_ACRONYM = r"[A-Z]{3,}(?=[A-Z][a-z]{3})"
_ABBREVIATION = r"(?:[A-Z]{1,5}|[A-Za-z][a-z]{0,4})(?![a-z])"

# A standalone run of fewer than 24 same-case letters may be a word in some language, regardless of its consonants.
_STANDALONE_WORD = (
    r"(?<![A-Za-z0-9])(?:[A-Za-z][a-z]{1,22}+|[A-Z]{1,23}+)(?![A-Za-z0-9])"
)

# A sequence of words, numbers and separators. Abbreviations are allowed, but not consecutively.
# Temporary AWS access key IDs are excluded because their "ASIA" prefix looks like a word.
_WORD_LIKE = (
    r"(?!.*ASIA[A-Z0-9]{16})"
    rf"(?:[^A-Za-z]|{_STANDALONE_WORD}|{_WORD}|{_ACRONYM}|{_ABBREVIATION}(?:{_WORD}|(?![A-Za-z])))*+"
)

# An identifier with one embedded number, such as decodeBase64String.
_NUMBERED_NAME = rf"\A(?!(?:.*?[0-9][A-Za-z]){{2}}){_WORD_LIKE}\z"

# Known false positives: strings that look random but are not secrets.
ALLOWLIST_PATTERNS = (
    # Words, numbers, paths and identifiers with a numeric suffix: word-like, with no letter directly after a digit.
    rf"\A(?!.*[0-9][A-Za-z]){_WORD_LIKE}\z",
    # UUIDs.
    r"\A\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}\z",
    # Integrity hashes of web resources and packages.
    r"\Asha(1|256|384|512)-",
    # Placeholders and sequential letters or digits.
    r"(?i)example|sample|placeholder|changeme|dummy|xxxxxx|abcdefgh|01234567",
)


@dataclass(frozen=True)
class CharacterClass:
    """Flags a run of ``alphabet`` if any ``window`` of it reaches ``threshold`` bits of entropy per character.

    Set ``fallback`` when the threshold is low enough for ordinary identifiers to reach it. A fallback class skips
    word-like strings, and runs already covered by a higher-priority match with the same start.
    """

    kind: str
    alphabet: str
    window: int
    threshold: float
    fallback: bool = False

    def __post_init__(self):
        if not (
            self.alphabet.isascii()
            and self.alphabet.isprintable()
            and 1 < self.window < 128
        ):
            raise ValueError(
                "A character class needs printable ASCII characters and a window of 2 to 127."
            )


CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 3.0),
    CharacterClass("entropy_base32", string.ascii_uppercase + "234567", 24, 3.7),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 4.05
    ),
    # For each of these alphabets, about 99% of random windows reach the threshold.
    CharacterClass(
        "entropy_lower", string.ascii_lowercase + string.digits, 16, 3.1, fallback=True
    ),
    CharacterClass(
        "entropy_upper", string.ascii_uppercase + string.digits, 16, 3.1, fallback=True
    ),
    CharacterClass(
        "entropy_mixed",
        string.ascii_letters + string.digits + "+/_-",
        16,
        3.3,
        fallback=True,
    ),
)


def find_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowlist: Sequence[str] = ALLOWLIST_PATTERNS,
) -> DataFrame:
    """Add a ``secrets`` column with a ``(kind, start, end)`` span, in code points, for each finding in the text.

    Each of ``SECRET_PATTERNS`` contributes its full, leftmost non-overlapping matches; an assigned value must have
    at least eight characters. Each of ``classes`` contributes its high-entropy runs, unless the enclosing string
    matches an ``allowlist`` regex. The allowlist never suppresses pattern matches. Spans of different kinds may
    overlap, and are sorted by start, then by kind in the order given. Null or empty text has no findings.
    """
    kinds = [*SECRET_PATTERNS, *(character_class.kind for character_class in classes)]
    is_fallback = F.lit(
        [False] * len(SECRET_PATTERNS)
        + [character_class.fallback for character_class in classes]
    )

    def add_rank(kind: str, spans: Column) -> Column:
        rank = F.lit(kinds.index(kind)).alias("rank")
        return F.transform(
            spans,
            lambda span: F.struct(
                span["start"].alias("start"), rank, span["end"].alias("end")
            ),
        )

    def scan_entropy(candidates: Column) -> Column:
        return F.concat(
            *(
                add_rank(
                    char_class.kind, _find_high_entropy_runs(candidates, char_class)
                )
                for char_class in classes
            )
        )

    def scan_text(text: Column) -> Column:
        matches = {
            kind: find_match_spans(text, pattern)
            for kind, pattern in SECRET_PATTERNS.items()
        }
        matches["assign"] = F.filter(matches["assign"], _has_min_assigned_length)
        entropy_spans = (
            [let(_find_candidates(text, classes, allowlist), scan_entropy)]
            if classes
            else []
        )
        sorted_spans = F.sort_array(
            F.concat(
                *(add_rank(kind, spans) for kind, spans in matches.items()),
                *entropy_spans,
            )
        )
        return let(sorted_spans, drop_redundant_fallbacks)

    def drop_redundant_fallbacks(spans: Column) -> Column:
        def should_keep(span: Column, index: Column) -> Column:
            # At most one span of each kind starts at a given offset, which bounds the lookback.
            previous = F.slice(
                spans,
                F.greatest(index - len(kinds), F.lit(0)) + 1,
                F.least(index, F.lit(len(kinds))),
            )
            is_covered = F.exists(
                previous,
                lambda other: (other["start"] == span["start"])
                & (other["end"] >= span["end"]),
            )
            return ~(is_fallback[span["rank"]] & is_covered)

        return F.filter(spans, should_keep)

    def resolve_kind(span: Column) -> Column:
        kind = F.lit(kinds)[span["rank"]]
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    return with_struct_fields(
        docs,
        F.struct(
            F.transform(let(sanitized_text(), scan_text), resolve_kind).alias("secrets")
        ),
    )


def redact_secrets(docs: DataFrame, marker: str = "[REDACTED]") -> DataFrame:
    """Replace the spans detected by ``find_secrets`` with ``marker``, merging overlapping or adjacent spans.

    Text with no findings, including null, is left unchanged. The added ``secrets`` column refers to the original text.
    """
    redacted = replace_spans(sanitized_text(), F.col("secrets"), marker)
    return find_secrets(docs).withColumn(
        "text", F.when(F.size("secrets") > 0, redacted).otherwise(F.col("text"))
    )


def max_window_entropy(run: Column, window: int) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over a sliding window of ``window`` characters.

    ``run`` must be ASCII and at least ``window`` characters long. The entropy is log w - sum(c log c) / w over the
    window's character counts c. Each step changes two counts, so the sum is updated incrementally with two terms.
    The counts are stored as the characters of a string, indexed by character code, because Spark replaces one
    character much faster than one array element.
    """
    terms = [count * math.log2(count or 1) for count in range(window + 1)]
    deltas = F.lit([next_term - term for term, next_term in zip(terms, terms[1:])])

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def remove_char(state: Column, code: Column) -> Column:
        count = F.ascii(F.substring(state["counts"], code, 1)) - 1
        return make_state(
            F.overlay(state["counts"], F.char(count), code),
            state["total"] - deltas[count],
            state["least"],
        )

    def add_char(state: Column, code: Column, is_window_full: Column) -> Column:
        count = F.ascii(F.substring(state["counts"], code, 1))
        total = state["total"] + deltas[count]
        min_total = F.least(state["least"], F.when(is_window_full, total))
        return make_state(
            F.overlay(state["counts"], F.char(count + 1), code), total, min_total
        )

    def find_min_total(codes: Column) -> Column:
        def slide_window(state: Column, index: Column) -> Column:
            trimmed_state = F.when(
                index >= window, remove_char(state, codes[index - window])
            ).otherwise(state)
            return let(
                trimmed_state,
                lambda state: add_char(state, codes[index], index >= window - 1),
            )

        initial_state = make_state(
            F.repeat(F.char(F.lit(0)), 127), F.lit(0.0), F.lit(terms[-1])
        )
        return F.aggregate(
            F.sequence(F.lit(0), F.size(codes) - 1), initial_state, slide_window
        )["least"]

    return (
        math.log2(window)
        - let(F.transform(F.split(run, ""), lambda char: F.ascii(char)), find_min_total)
        / window
    )


def _has_min_assigned_length(match: Column) -> Column:
    return (
        F.length(F.regexp_extract(match["value"], SECRET_PATTERNS["assign"], 2))
        >= _MIN_ASSIGNED_LENGTH
    )


def _find_candidates(
    text: Column, classes: Sequence[CharacterClass], allowlist: Sequence[str]
) -> Column:
    """Find, in a single pass, the non-allowlisted strings that could contain a run of any character class."""
    alphabet = "".join(character_class.alphabet for character_class in classes)
    matches = find_match_spans(
        text,
        _run_pattern(
            alphabet, min(character_class.window for character_class in classes)
        ),
    )
    allowlist_regex = "|".join(f"(?:{pattern})" for pattern in allowlist)
    return (
        F.filter(matches, lambda candidate: ~candidate["value"].rlike(allowlist_regex))
        if allowlist
        else matches
    )


def _find_high_entropy_runs(
    candidates: Column, character_class: CharacterClass
) -> Column:
    def has_high_entropy(run: Column) -> Column:
        return (
            F.round(max_window_entropy(run["value"], character_class.window), 9)
            >= character_class.threshold
        )

    def scan_candidate(candidate: Column) -> Column:
        runs = find_match_spans(
            candidate["value"],
            _run_pattern(character_class.alphabet, character_class.window),
        )
        return F.transform(
            F.filter(runs, has_high_entropy),
            lambda run: F.struct(
                *(
                    (candidate["start"] + run[field]).alias(field)
                    for field in ("start", "end")
                )
            ),
        )

    if character_class.fallback:
        candidates = F.filter(
            candidates, lambda candidate: ~candidate["value"].rlike(_NUMBERED_NAME)
        )
    return F.flatten(F.transform(candidates, scan_candidate))


def _run_pattern(alphabet: str, min_length: int) -> str:
    return f"[{re.escape(''.join(sorted(set(alphabet))))}]{{{min_length},}}"
