"""Allow or block URLs by pattern rules, using only built-in Spark functions.

Each rule is indexed by its rarest literal token, measured by the number of URLs that contain it. URLs are joined to
candidate rules on their tokens, and regular expressions are evaluated only for those candidates.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bucketmeter.operators.joins import (
    lookup_join,
    estimate_max_bytes,
    sparse_salted_join,
)
from bucketmeter.session import materialize_as_table

RULE_SCHEMA = "verdict string, host string, path string"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
# A token adjacent to a wildcard may be part of a longer token in the URL, so it cannot be used as a join key.
_WHOLE_TOKEN_PATTERN = "(?<![A-Za-z0-9*])[A-Za-z0-9]++(?![*])"
_TOKEN_PATTERN = "[A-Za-z0-9]+"
# Sentinel token added to every URL. Rules without a literal token are indexed under it.
_MATCH_ALL_TOKEN = ""


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    id_column: str = "page_id",
) -> DataFrame:
    """Return each row's id, the ``host`` and ``path`` of its ``url``, and the applied ``rule`` and ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lowercased, and the path from there to
    ``?`` or ``#``. A rule (``RULE_SCHEMA``) matches its host and all subdomains if its path is a prefix of the URL's.
    ``*`` is a wildcard, and an empty or null part matches everything. The longest matching rule applies; ties go to
    ``block``, then to the first rule in code-point order. If no rule matches, the verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path. Rows with a null or duplicate id are evaluated
    independently. Rules without a verdict are ignored, as are extra columns. Either input may be empty.
    """
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _URL_PARTS_PATTERN, group)
        for group in (1, 2)
    )
    urls = pages.select(
        F.col(id_column).alias("id"),
        _ascii_lower(host).alias("host"),
        path.alias("path"),
    )
    urls = materialize_as_table(urls.withColumn("row", F.monotonically_increasing_id()))
    url_tokens = urls.withColumn(
        "token",
        F.explode(
            F.array_append(
                _extract_url_tokens(_TOKEN_PATTERN, F.col("path")), _MATCH_ALL_TOKEN
            )
        ),
    )
    rule_index = materialize_as_table(
        index_rules(rules, url_tokens.groupBy("token").count())
    )

    join_condition = (F.col("token") == F.col("rarest_token")) & F.regexp_like(
        F.concat("host", "path"), F.col("pattern")
    )
    precedence = F.struct(
        -F.length("rule"), F.col("verdict") != "block", "rule", "verdict"
    )
    return (
        lookup_join(
            url_tokens,
            rule_index,
            estimate_max_bytes(rule_index),
            join_condition,
            "left",
        )
        .groupBy(*urls.columns)
        .agg(F.min(F.when(F.col("rule").isNotNull(), precedence)).alias("best"))
        .select(
            "id",
            "host",
            "path",
            "best.rule",
            F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
        )
        .withColumnRenamed("id", id_column)
    )


def index_rules(rules: DataFrame, token_counts: DataFrame) -> DataFrame:
    """Return each distinct ``rule`` with its ``verdict``, regex ``pattern`` and ``rarest_token``.

    ``token_counts`` must have one ``count`` per ``token``.
    """
    host = _ascii_lower(F.coalesce("host", F.lit("")))
    path = F.coalesce("path", F.lit(""))
    normalized_rules = (
        rules.dropna(subset="verdict")
        .select("verdict", host.alias("host"), path.alias("path"))
        .distinct()
    )
    subdomain_pattern = F.when(F.col("host") == "", "[^/]*").otherwise(r"(?:[^/]*\.)?")
    host_pattern = F.concat(
        F.lit("(?s)^"),
        subdomain_pattern,
        _wildcard_to_regex("host", "[^/]*"),
        F.lit("(?![^/])"),
    )
    rule_tokens = normalized_rules.select(
        F.concat("host", "path").alias("rule"),
        "verdict",
        F.concat(host_pattern, _wildcard_to_regex("path", ".*")).alias("pattern"),
        F.explode_outer(
            _extract_url_tokens(_WHOLE_TOKEN_PATTERN, F.concat("path", F.lit("*")))
        ).alias("token"),
    )
    rule_token_counts = sparse_salted_join(
        rule_tokens.fillna({"token": _MATCH_ALL_TOKEN}), token_counts, ["token"], "left"
    )
    rarest_token = F.min(F.struct(F.coalesce("count", F.lit(0)), "token"))["token"]
    return rule_token_counts.groupBy("rule", "verdict", "pattern").agg(
        rarest_token.alias("rarest_token")
    )


def _extract_url_tokens(pattern: str, path: Column) -> Column:
    """Return the distinct host and path tokens, with path tokens prefixed by a slash."""
    path_tokens = F.transform(
        F.regexp_extract_all(path, F.lit(pattern), 0),
        lambda token: F.concat(F.lit("/"), token),
    )
    return F.array_union(F.regexp_extract_all("host", F.lit(pattern), 0), path_tokens)


def _wildcard_to_regex(column: str, wildcard_regex: str) -> Column:
    return F.replace(
        F.regexp_replace(column, r"[\p{Punct}&&[^*]]", r"\\$0"),
        F.lit("*"),
        F.lit(wildcard_regex),
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
