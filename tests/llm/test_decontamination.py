"""Tests for spaced-seed decontamination against a brute-force comparison of every item at every offset."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from bucketmeter.llm import queries
from bucketmeter.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_overlaps,
    flag_contamination,
)
from tests.comparing import collect_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    make_df,
    generate_text,
    read_sample_rows,
)


def make_benchmark_df(spark, items):
    return make_df(spark, items, "item_id long, text string")


def overlaps(text, item):
    words, item_words = text.split(), item.split()
    for offset in range(-len(item_words), len(words)):
        matches = [
            0 <= offset + i < len(words) and words[offset + i] == word
            for i, word in enumerate(item_words)
        ]
        if any(
            sum(matches[start : start + 13]) >= min(11, len(matches))
            for start in range(len(matches))
        ):
            return len(item_words) >= 7
    return False


def test_flags_overlaps_with_any_two_substitutions_but_not_three(spark):
    item = generate_text(13, "item")
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        f"before {replace_words(item, dict.fromkeys(positions, 'other'))} after"
        for positions in substitutions
    ]
    flags_df = flag_contamination(
        documents(spark, enumerate(texts)), make_benchmark_df(spark, [(1, item)])
    )
    assert collect_rows(flags_df, "doc_id", "contaminated") == list(
        enumerate(len(positions) == 2 for positions in substitutions)
    )
    assert not re.search(
        "Python|Pandas|Arrow|NestedLoop|Cartesian",
        flags_df._jdf.queryExecution().toString(),
    )


def test_small_vocabulary_matches_brute_force_without_broadcast_joins(
    spark, no_broadcasts
):
    rng = random.Random(4)
    texts, items = (
        [" ".join(rng.choices("ab", k=rng.randint(3, 24))) for _ in range(count)]
        for count in (99, 16)
    )
    expected = [
        (i, j)
        for i, text in enumerate(texts)
        for j, item in enumerate(items)
        if overlaps(text, item)
    ]
    assert 50 < len(expected) < 400
    overlaps_df = find_overlaps(
        documents(spark, enumerate(texts)), make_benchmark_df(spark, enumerate(items))
    )
    assert collect_rows(overlaps_df, "doc_id", "item_id") == expected


def test_reports_all_items_with_same_normalized_text(spark):
    item = generate_text(20, "item")
    benchmark_df = make_benchmark_df(
        spark,
        [(1, item), (2, item.upper()), (2, item), (3, generate_text(20, "another"))],
    )
    overlaps_df = find_overlaps(
        documents(spark, [(7, f"before {item} after")]), benchmark_df
    )
    assert collect_rows(overlaps_df, "item_id", "first_word", "end_word", "hits") == [
        (1, 1, 21, 26),
        (2, 1, 21, 26),
    ]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask"):
        SpacedSeeds(masks=("111111",))


def test_handles_edge_case_documents_and_benchmark_items(spark, odd_docs):
    leaked = [EDGE_CASE_ROWS[6], EDGE_CASE_ROWS[8], EDGE_CASE_ROWS[-1]]
    suffixes = [", ".join(text.upper().split()[-20:]) for _, text in leaked]
    benchmark_df = make_benchmark_df(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "one"),
            (4, suffixes[0]),
            *zip([4, None, 5], suffixes),
        ],
    )
    clean_df = drop_contaminated(odd_docs, benchmark_df)
    assert clean_df.columns == odd_docs.columns
    assert Counter(collect_rows(clean_df)) == Counter(
        (*row, *CONFLICTING_COLUMN_NAMES) for row in EDGE_CASE_ROWS if row not in leaked
    )
    flags_df = flag_contamination(odd_docs, benchmark_df).selectExpr(
        "doc_id", "get(overlaps.end_word, 0)"
    )
    expected = [
        (doc_id, len(text.split()) if (doc_id, text) in leaked else None)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert Counter(collect_rows(flags_df)) == Counter(expected)


def test_handles_empty_tables(spark, odd_docs, no_docs):
    assert (
        collect_rows(
            flag_contamination(
                no_docs, make_benchmark_df(spark, [(1, generate_text(20, 1))])
            )
        )
        == []
    )
    assert drop_contaminated(odd_docs, make_benchmark_df(spark, [])).count() == len(
        EDGE_CASE_ROWS
    )


def test_sample_corpus_flags_are_bounded_by_ngram_overlap(spark, sample_dir):
    def extract_ngrams(text, n):
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[offset:] for offset in range(n))))

    def find_docs_sharing_ngrams(n):
        benchmark_ngrams = set().union(
            *(
                extract_ngrams(text, n)
                for (text,) in read_sample_rows(sample_dir, "benchmark", "text")
            )
        )
        docs = read_sample_rows(sample_dir, "documents", "doc_id", "text")
        return {
            (doc_id,)
            for doc_id, text in docs
            if extract_ngrams(text, n) & benchmark_ngrams
        }

    flagged = set(
        collect_rows(
            queries.benchmark_contamination(spark, sample_dir).where("contaminated"),
            "doc_id",
        )
    )
    assert (
        set() < find_docs_sharing_ngrams(11) <= flagged <= find_docs_sharing_ngrams(6)
    )
