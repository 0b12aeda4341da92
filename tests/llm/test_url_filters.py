"""Test token-indexed URL rule matching against brute-force evaluation of every rule."""

import random
import re
from collections import Counter

import duckdb

from bucketmeter.llm import queries
from bucketmeter.llm.url_filters import RULE_SCHEMA, index_rules, apply_url_rules
from tests.comparing import collect_rows
from tests.llm.corpus import make_df, with_conflicting_columns

# Synthetic URLs, each with its expected host, path, matching rule and verdict.
EDGE_CASE_URLS = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("example.org/es/1", "", "", None, "allow"),
    ("https://example.org", "example.org", "", None, "allow"),
    ("https://example.org?x=/es/", "example.org", "", None, "allow"),
    (
        "HTTP://WWW.Example.ORG/es/a?b#c",
        "www.example.org",
        "/es/a",
        "example.org/es/",
        "block",
    ),
    ("https://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    (
        "https://example.org/en/123",
        "example.org",
        "/en/123",
        "example.org/en/1",
        "block",
    ),
    ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("https://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
    ("a://É\n.com/de/\n#://b.org/", "É\n.com", "/de/\n", "com/de/", "block"),
    ("https://x.net/a.com/de/", "x.net", "/a.com/de/", None, "allow"),
    ("://com/fr/" + "a/" * 100_000, "com", "/fr/" + "a/" * 100_000, "com/fr/", "allow"),
]


def make_pages_df(spark, records):
    return make_df(spark, records, "page_id long, url string")


def test_edge_case_urls_with_null_and_duplicate_ids(spark):
    cases = [(page_id, *case) for case in EDGE_CASE_URLS for page_id in (1, 1, None)]
    verdicts_df = apply_url_rules(
        with_conflicting_columns(make_pages_df(spark, cases)),
        spark.sql(queries.URL_RULES_SQL),
    )
    assert Counter(collect_rows(verdicts_df)) == Counter(
        (page_id, *expected) for page_id, _, *expected in cases
    )
    assert not re.search(
        "Python|Pandas|Arrow|NestedLoop|Cartesian",
        verdicts_df._jdf.queryExecution().toString(),
    )


def test_wildcards_and_tie_breaking_with_broadcast_disabled(spark, no_broadcasts):
    rng = random.Random(5)

    def random_string(alphabet, min_length, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    def evaluate_rules(host, path):
        def matches_url(pattern):
            return re.fullmatch(
                re.escape(pattern).replace(r"\*", ".*"), f".{host} {path}"
            )

        matching_rules = [
            (-len(h + p), v != "block", h + p, v)
            for v, h, p in rules
            if matches_url(f"*.{h or '*'} {p}*")
        ]
        return min(matching_rules)[2:] if matching_rules else (None, "review")

    urls = [
        (
            random_string("ab.", 1, 5),
            "/" + random_string("ab/+", 0, 5) if page_id % 9 else "",
        )
        for page_id in range(300)
    ]
    rules = [
        (
            rng.choice(["allow", "block"]),
            random_string("ab.*", 0, 3),
            "/" + random_string("ab/+*", 1, 3),
        )
        for _ in range(80)
    ]
    rules_df = make_df(spark, [*rules, *rules[:5], (None, None, None)], RULE_SCHEMA)
    verdicts_df = apply_url_rules(
        make_pages_df(spark, enumerate(f"x://{host}{path}" for host, path in urls)),
        rules_df,
        default="review",
    )
    expected = [
        (page_id, *url, *evaluate_rules(*url)) for page_id, url in enumerate(urls)
    ]
    assert {row[-1] for row in expected} == {"allow", "block", "review"}
    assert collect_rows(verdicts_df) == expected


def test_rules_are_indexed_by_rarest_complete_token(spark):
    rules = [
        ("block", "ads.example.org", "/en/1"),
        ("block", "*ads.org", "/en/"),
        ("block", None, "/*.exe"),
    ]
    token_counts_df = make_df(
        spark,
        [("org", 9), ("example", 8), ("/en", 5), ("ads", 2), ("/1", 1)],
        "token string, count long",
    )
    assert collect_rows(
        index_rules(make_df(spark, rules, RULE_SCHEMA), token_counts_df),
        "rule",
        "rarest_token",
    ) == [
        ("*ads.org/en/", "/en"),
        ("/*.exe", ""),
        ("ads.example.org/en/1", "ads"),
    ]


def test_empty_tables(spark):
    assert (
        collect_rows(
            apply_url_rules(make_pages_df(spark, []), spark.sql(queries.URL_RULES_SQL))
        )
        == []
    )
    default_verdicts_df = apply_url_rules(
        make_pages_df(spark, [(1, "x://a/b")]), make_df(spark, [], RULE_SCHEMA)
    )
    assert collect_rows(default_verdicts_df) == [(1, "a", "/b", None, "allow")]


def test_sample_page_verdicts_match_duckdb(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.sql(f"CREATE VIEW pages AS FROM '{sample_dir}/pages.parquet'")
        expected = sorted(conn.sql(queries.URL_VERDICTS_SQL).fetchall())
    assert collect_rows(queries.url_verdicts(spark, sample_dir)) == expected
