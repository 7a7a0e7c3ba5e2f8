"""Recognise licences by their sentences, in native expressions and without a shuffle.

The method is that of German, Manabe and Inoue, "A sentence-matching method for automatic license identification
of source code files" (2010).
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.llm.frames import sanitized_text, with_struct_fields
from stockwright.llm.license_rules import (
    CATEGORIES,
    KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)
from stockwright.llm.spans import let

# A sentence ends at a full stop or semicolon before white space, unless that closes an abbreviation, and at a line
# without letters or digits. A single line break does not end it, because notices are wrapped.
_SENTENCE_END_PATTERN = r"[.;](?<!\b(?:v|ver|inc|ltd)\.)\s|\n[^\n\p{Alnum}]*\n"

# A line such as "License: MIT" is a sentence of its own.
_TAG_LINE_PATTERN = r"(?m)^[^\n\p{Alnum}]*(?:spdx-license-identifier|licen[sc]e) *:.*"


def find_licenses(
    docs: DataFrame,
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    keywords: Sequence[str] = KEYWORDS,
) -> DataFrame:
    """Add ``license_sentences``, ``licenses`` and ``license_category``.

    ``license_sentences`` has the identifiers of the text's known sentences in order; other sentences leave no gap.
    ``licenses`` has the names of the rules that match them, distinct and sorted, and ``license_category`` is the
    most restrictive category among these. A null text, or one without a licence, has none and a null category.
    Only sentences that contain one of the lower-case ``keywords`` are compared with the known ones.
    """

    def verdict(identifiers: Column) -> Column:
        return let(
            _match_rules(identifiers, rules),
            lambda matching: report(identifiers, matching),
        )

    def report(identifiers: Column, matching: Column) -> Column:
        return F.struct(
            identifiers.alias("license_sentences"),
            F.sort_array(F.array_distinct(matching["license"])).alias("licenses"),
            F.get(F.lit(list(CATEGORIES)), F.array_min(matching["category"])).alias(
                "license_category"
            ),
        )

    normalised = _normalised_sentences(sanitized_text(), keywords)
    identifiers = F.flatten(
        F.transform(
            normalised, lambda sentence: _match_sentence_ids(sentence, sentences)
        )
    )
    return with_struct_fields(docs, let(identifiers, verdict))


def _normalised_sentences(text: Column, keywords: Sequence[str]) -> Column:
    def has_keyword(lowered: Column) -> Column:
        return F.exists(
            F.lit(list(keywords)), lambda keyword: lowered.contains(keyword)
        )

    def normalise(sentence: Column) -> Column:
        return F.trim(
            F.replace(
                F.regexp_replace(sentence, r"[^\p{L}0-9]+", " "),
                F.lit("licenc"),
                F.lit("licens"),
            )
        )

    def split(lowered: Column) -> Column:
        parts = F.split(
            F.regexp_replace(lowered, _TAG_LINE_PATTERN, ". $0. "),
            _SENTENCE_END_PATTERN,
        )
        return F.when(
            has_keyword(lowered), F.transform(F.filter(parts, has_keyword), normalise)
        ).otherwise(F.array())

    return let(F.lower(text), split)


def _match_sentence_ids(sentence: Column, sentences: Mapping[str, str]) -> Column:
    """Name the known sentences in a normalised one. There are several where punctuation between them is missing."""
    known = F.array(
        *(
            F.struct(
                F.regexp_instr(sentence, F.lit(rf"\b(?:{pattern})\b")).alias("place"),
                F.lit(rank).alias("rank"),
                F.lit(identifier).alias("identifier"),
            )
            for rank, (identifier, pattern) in enumerate(sentences.items())
        )
    )

    def first_at_each_place(found: Column) -> Column:
        return F.filter(
            found,
            lambda match, i: F.array_position(found["place"], match["place"]) == i + 1,
        )["identifier"]

    return let(
        F.sort_array(F.filter(known, lambda match: match["place"] > 0)),
        first_at_each_place,
    )


def _match_rules(identifiers: Column, rules: Sequence[LicenseRule]) -> Column:
    """Try the rules in order on the sequence of identifiers, striking out the sentences that each one matches."""
    table = F.array(
        *(
            F.struct(
                F.lit(_sequence_pattern(rule)).alias("pattern"),
                F.lit(rule.license).alias("license"),
                F.lit(CATEGORIES.index(rule.category)).alias("category"),
                F.lit(rule.fallback).alias("fallback"),
            )
            for rule in rules
        )
    )

    def state(rest: Column, matching: Column) -> Column:
        return F.struct(rest.alias("rest"), matching.alias("matching"))

    def apply(before: Column, rule: Column) -> Column:
        applies = F.rlike(before["rest"], rule["pattern"]) & ~(
            rule["fallback"] & (F.size(before["matching"]) > 0)
        )
        after = state(
            F.regexp_replace(before["rest"], rule["pattern"], "|"),
            F.array_append(before["matching"], rule),
        )
        return F.when(applies, after).otherwise(before)

    none = F.slice(table, 1, 0)
    sequence = F.concat(F.lit("<"), F.array_join(identifiers, "><"), F.lit(">"))
    return F.when(
        F.size(identifiers) > 0,
        F.aggregate(table, state(sequence, none), apply)["matching"],
    ).otherwise(none)


def _sequence_pattern(rule: LicenseRule) -> str:
    return "".join(
        f"(?:<{re.escape(name.removesuffix('?'))}>){'?' * name.endswith('?')}"
        for name in rule.sentences.split()
    )
