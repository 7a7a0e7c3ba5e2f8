"""Filter URLs against allowlists and blocklists of any size, using native expressions.

Each rule is translated to a regular expression and indexed by its literal token that occurs in the fewest URLs.
URLs are joined to candidate rules on their tokens, and only those candidates are evaluated.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.llm.frames import (
    temp_column_name,
    with_struct_fields,
    materialize_and_free_shuffle,
)
from stockwright.operators.groups import join_group_values

# A starter blocklist of pattern rules: gambling, drug and adult spam, advertising, and non-content pages.
BLOCKED_PATTERNS = (
    "^casino^",
    "^poker^*^bonus^",
    "^free-bets^",
    "^sports-betting^",
    "^cheap^*^pills^",
    "^viagra^",
    "^porn^",
    "^xxx^",
    "||adult-",
    "||spam-",
    "^link-farm^",
    "||ads.",
    "||ads-",
    "||adserver.",
    "/wp-login.php^",
    "/cgi-bin/",
    "^add-to-cart=",
    "^phpsessid=",
    ".exe|",
    ".apk|",
)

_TOKEN_PATTERN = r"[a-z0-9]+"
_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_REGEX_METACHARACTERS = r"[\\.\[\]{}()*+?^$|]"


def build_rule_table(
    spark: SparkSession, sites: dict[str, str], patterns: dict[str, str]
) -> DataFrame:
    """Build the ``(kind, rule, action)`` table for ``filter_urls`` from two rule-to-action mappings."""
    rows = [
        (kind, *entry)
        for kind, rules in (("site", sites), ("pattern", patterns))
        for entry in rules.items()
    ]
    entries = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    return spark.range(1).select(
        F.inline(
            entries.cast("array<struct<kind: string, rule: string, action: string>>")
        )
    )


def filter_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, the best matching site ``rule`` and ``pattern``, if any, and the ``verdict``.

    The host runs from the first ``://`` up to ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path follows it
    up to ``?`` or ``#``. Both are empty for a null URL or one without ``://``. ``rules`` has a ``kind``, a ``rule``
    and an ``action`` (``allow`` or ``block``); rows with an unknown kind or action, or an empty rule, are ignored.

    - A ``site`` rule such as ``example.net/en/`` matches that host and its subdomains, with its path as a prefix.
    - A ``pattern`` matches anywhere in the URL, ignoring ASCII case. ``*`` is a wildcard, and ``^`` matches an
      ASCII alphanumeric token boundary. A leading or trailing ``|`` anchors the pattern to that end of the URL,
      and a leading ``||`` anchors it to the start of a hostname label.

    Within each kind the longest rule wins; ties go to ``block``, then to the rule that sorts last. Site rules take
    precedence over patterns, and unmatched URLs are allowed. Select the needed columns first, since all are shuffled.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    distinct_urls = materialize_and_free_shuffle(
        pages.select(url.alias("url")).distinct()
    )
    # Add the empty token to every URL, since it is the join key for rules that have no literal token.
    token_array = F.array_union(
        F.regexp_extract_all(_ascii_lower(F.col("url")), F.lit(_TOKEN_PATTERN), 0),
        F.array(F.lit("")),
    )
    url_tokens = distinct_urls.withColumn("token", F.explode(token_array))

    host, path = _extract_host_and_path(F.col("url"))
    match_target = F.when(F.col("kind") == "site", F.concat(host, path)).otherwise(
        _ascii_lower(F.col("url"))
    )
    precedence = F.struct(F.length("rule"), "action", "rule")
    join_key = temp_column_name()
    site_col = temp_column_name()
    pattern_col = temp_column_name()
    best_matches = (
        url_tokens.join(build_rule_index(rules, url_tokens), "token")
        .filter(F.rlike(match_target, F.col("regex")))
        .groupBy(F.col("url").alias(join_key))
        .agg(
            F.max(F.when(F.col("kind") == "site", precedence)).alias(site_col),
            F.max(F.when(F.col("kind") == "pattern", precedence)).alias(pattern_col),
        )
    )
    host, path = _extract_host_and_path(url)
    verdict = F.struct(
        host.alias("host"),
        path.alias("path"),
        F.col(site_col)["rule"].alias("rule"),
        F.col(pattern_col)["rule"].alias("pattern"),
        F.coalesce(
            F.col(site_col)["action"], F.col(pattern_col)["action"], F.lit("allow")
        ).alias("verdict"),
    )
    return with_struct_fields(
        join_group_values(
            pages.withColumn(join_key, url), best_matches, [join_key], "left"
        ),
        verdict,
    ).drop(join_key, site_col, pattern_col)


def build_rule_index(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each distinct valid rule with its ``regex`` and its least frequent literal ``token`` in ``url_tokens``."""
    is_valid = (
        F.col("kind").isin("site", "pattern")
        & F.col("action").isin("allow", "block")
        & (F.col("rule") != "")
    )
    is_site = F.col("kind") == "site"
    rule = F.col("rule")
    # A token is literal only if delimited on both sides: not at an unanchored end, and not next to a wildcard.
    host_terminator = F.when(rule.contains("/"), "").otherwise("/")
    delimited_rule = F.when(
        is_site, F.concat(F.lit("."), rule, host_terminator)
    ).otherwise(rule)
    literal_tokens = F.regexp_extract_all(
        _ascii_lower(delimited_rule),
        F.lit(rf"(?<=[^a-z0-9*]){_TOKEN_PATTERN}(?=[^a-z0-9*])"),
        0,
    )
    rule_tokens = materialize_and_free_shuffle(
        rules.filter(is_valid).select(
            "kind", "rule", "action", F.explode_outer(literal_tokens).alias("token")
        )
    )
    token_counts = (
        url_tokens.join(rule_tokens, "token", "left_semi")
        .groupBy("token")
        .agg(F.count("*").alias("urls"))
    )
    token_sort_key = F.struct(F.coalesce("urls", F.lit(0)), -F.length("token"), "token")
    return materialize_and_free_shuffle(
        join_group_values(rule_tokens, token_counts, ["token"], "left")
        .groupBy("kind", "rule", "action")
        .agg(F.coalesce(F.min(token_sort_key)["token"], F.lit("")).alias("token"))
        .withColumn(
            "regex",
            F.when(is_site, _site_regex(rule)).otherwise(
                _pattern_regex(_ascii_lower(rule))
            ),
        )
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_host_and_path(url: Column) -> tuple[Column, Column]:
    return _ascii_lower(F.regexp_extract(url, _HOST_PATH_PATTERN, 1)), F.regexp_extract(
        url, _HOST_PATH_PATTERN, 2
    )


def _escape_regex(text: Column) -> Column:
    return F.regexp_replace(text, _REGEX_METACHARACTERS, r"\\$0")


def _site_regex(rule: Column) -> Column:
    host = _ascii_lower(F.substring_index(rule, "/", 1))
    path = F.regexp_extract(rule, r"(?s)/.*", 0)
    path_regex = F.when(path == "", F.lit(r"(/|\z)")).otherwise(_escape_regex(path))
    return F.concat(F.lit(r"\A([^/]*\.)?"), _escape_regex(host), path_regex)


def _pattern_regex(rule: Column) -> Column:
    start_anchor = (
        F.when(rule.startswith("||"), r"\A(?>.*?://)([^/?#]*\.)?")
        .when(rule.startswith("|"), r"\A")
        .otherwise("")
    )
    unanchored = F.regexp_replace(rule, r"\A\|\|?", "")
    body = _escape_regex(F.regexp_replace(unanchored, r"\|\z", ""))
    body = F.replace(
        F.replace(body, F.lit(r"\*"), F.lit(".*")),
        F.lit(r"\^"),
        F.lit("(?:(?<![a-z0-9])|(?![a-z0-9]))"),
    )
    return F.concat(
        F.lit("(?s)"),
        start_anchor,
        body,
        F.when(unanchored.endswith("|"), r"\z").otherwise(""),
    )
