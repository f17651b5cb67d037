"""Pattern-based URL allowlist and blocklist filtering in pure Spark SQL.

Evaluating every rule against every URL does not scale to blocklists with millions of entries. Instead, each rule is
indexed by one token that every matching URL must contain, choosing the least frequent in the input URLs. An
equi-join on a URL's tokens retrieves a few candidate rules, and only their regular expressions are evaluated.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.skew import salted_join
from orderloom.sources.scratch import save

ALLOW, BLOCK = "allow", "block"

_TOKEN_PATTERN = "[A-Za-z0-9]+"
# Exclude tokens adjacent to a wildcard, since they may match only part of a URL token.
_WHOLE_TOKEN_PATTERN = rf"(?<![A-Za-z0-9*]){_TOKEN_PATTERN}(?![A-Za-z0-9*])"
# Added to every URL as the fallback join key for rules that contain no complete token.
_CATCH_ALL_TOKEN = ""


class Rule(NamedTuple):
    """A rule matching URLs on `host` or any of its subdomains whose path starts with `path`.

    `*` matches any characters within the host or within the path. A-Z is case-sensitive only in the path.
    """

    verdict: str
    host: str
    path: str = ""


def create_rules_df(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Convert a small list of rules to the DataFrame expected by `classify_urls`."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    return spark.tvf.inline(
        rows.cast("array<struct<verdict: string, host: string, path: string>>")
    )


def extract_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Extract the host (from the first `://` up to `/`, `?` or `#`, with A-Z lowercased) and the path that follows (up
    to `?` or `#`). Both are empty if the URL is null or has no `://`."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return _lower_ascii(host).alias("host"), path.alias("path")


def index_rules(rules: DataFrame, urls: DataFrame) -> DataFrame:
    """Return `rule`, `verdict`, `regex` and the rarest `token` for each distinct rule in `rules` (verdict, host, path).

    Token frequencies are computed over the `url` column of `urls`, and ties go to the longest token. Rules with no
    host or with a verdict other than allow or block are ignored, and a null path is treated as empty. The regex is
    matched against a dot followed by the URL's host and path, and runs in time linear in their length.
    """
    host = _lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    host_regex = _wildcard_to_regex(F.concat(F.lit("*."), host), "[^/]")
    regex = F.concat(
        F.lit(r"(?s)\A"), host_regex, F.lit("(?![^/])"), _wildcard_to_regex(path, ".")
    )
    tokens = F.regexp_extract_all(
        F.concat(host, F.lit("/"), path, F.lit("*")), F.lit(_WHOLE_TOKEN_PATTERN), 0
    )
    rule_tokens = rules.filter(
        (host != "") & F.col("verdict").isin(ALLOW, BLOCK)
    ).select(
        F.concat(host, path).alias("rule"),
        "verdict",
        regex.alias("regex"),
        F.explode_outer(tokens).alias("token"),
    )
    url_tokens = urls.select(
        F.explode(_extract_tokens(F.concat(*extract_host_and_path("url")))).alias(
            "token"
        )
    )
    token_counts = (
        url_tokens.groupBy("token").count().join(rule_tokens, "token", "left_semi")
    )
    token_sort_key = F.struct(
        F.coalesce("count", F.lit(0)), -F.length("token"), "token"
    )
    return (
        rule_tokens.join(token_counts, "token", "left")
        .groupBy("rule", "verdict", "regex")
        .agg(
            F.coalesce(F.min(token_sort_key)["token"], F.lit(_CATCH_ALL_TOKEN)).alias(
                "token"
            )
        )
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return page_id, `host`, `path`, the applied `rule` and its `verdict` for each row of `pages` (page_id, url).

    The longest matching rule takes precedence; ties go to block, then to the rule that sorts first. If no rule
    matches, the rule is null and the verdict is `default`. This includes null, empty and schemeless URLs, whose host
    is empty. URLs are never truncated. Duplicate rows and null ids are classified normally, empty input returns no
    rows, and other columns are ignored. To avoid skew, no step groups by host, and joins on repeated URLs are salted.
    """
    return _apply_rules(pages, rules, default).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def drop_blocked(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Keep the rows of `pages` that `classify_urls` allows, with all columns unchanged."""
    return (
        _apply_rules(pages, rules, default)
        .filter(F.col("verdict") == ALLOW)
        .select("row.*")
    )


def _apply_rules(pages: DataFrame, rules: DataFrame, default: str) -> DataFrame:
    """Return the `classify_urls` columns plus the original `row` as a struct, which Spark prunes if it is unused."""
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default must be {ALLOW} or {BLOCK}, not {default!r}")
    parsed = pages.select(
        F.struct("*").alias("row"), "page_id", *extract_host_and_path("url")
    )
    parsed = parsed.withColumn("target", F.concat(F.lit("."), "host", "path"))
    tokens = F.array_append(_extract_tokens(F.col("target")), _CATCH_ALL_TOKEN)
    url_tokens = parsed.filter(F.col("host") != "").select(
        "page_id", "target", F.explode(tokens).alias("token")
    )
    precedence = F.struct(
        -F.length("rule"), F.col("verdict") == ALLOW, "rule", "verdict"
    )
    best_matches = (
        salted_join(
            url_tokens,
            save(index_rules(rules, pages)),
            ["token"],
            spread_by="page_id",
            how="inner",
        )
        .filter(F.regexp_like("target", F.col("regex")))
        .groupBy("target")
        .agg(F.min(precedence).alias("best"))
        .select("target", "best.rule", "best.verdict")
    )
    return salted_join(
        parsed, save(best_matches), ["target"], spread_by="page_id"
    ).fillna({"verdict": default})


def _extract_tokens(target: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(target, F.lit(_TOKEN_PATTERN), 0))


def _wildcard_to_regex(pattern: Column, char_class: str) -> Column:
    """Convert a wildcard pattern to a regex. Every wildcard but the last uses an atomic group that commits to the first
    occurrence of the next literal. This avoids catastrophic backtracking on long URLs without losing matches.
    """
    escaped = F.regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0")
    with_atomic_groups = F.regexp_replace(
        escaped, r"\*+([^*]+)(?=\*)", f"(?>{char_class}{{0,}}?$1)"
    )
    return F.regexp_replace(with_atomic_groups, r"\*+", f"{char_class}*")


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
