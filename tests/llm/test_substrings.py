"""Test passage deduplication against an exhaustive n-gram lookup, and chaining and alignment against naive implementations."""

import random
from collections import Counter, UserList
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bucketmeter.llm import queries
from bucketmeter.llm.chaining import GAP_COST, Match, align_chain, find_collinear_chains
from bucketmeter.llm.passages import PassageRules
from bucketmeter.llm.substrings import find_repeated_passages, remove_repeated_passages
from tests.comparing import collect_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)

PASSAGE_COLUMNS = (
    "doc_id",
    "first_word",
    "end_word",
    "source_doc_id",
    "source_first_word",
    "source_end_word",
    "edits",
)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for left_word in left:
        prev_row, row = row, [row[0] + 1]
        for pos, right_word in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[pos + 1] + 1,
                    prev_row[pos] + (left_word != right_word),
                )
            )
    return row[-1]


def exactly_repeated_words(records, ngram_size):
    first_doc_by_hash, repeated_positions = {}, set()
    for doc_id, text in sorted(records):
        words = text.encode().lower().split()
        for start in range(len(words) - ngram_size + 1):
            if (
                first_doc_by_hash.setdefault(
                    hash(tuple(words[start : start + ngram_size])), doc_id
                )
                < doc_id
            ):
                repeated_positions.update(
                    (doc_id, pos) for pos in range(start, start + ngram_size)
                )
    return repeated_positions


def covered_words(passages):
    return {
        (doc_id, pos)
        for doc_id, start, end, *_ in passages
        for pos in range(start, end)
    }


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.sets(
        st.tuples(st.integers(0, 90), st.integers(0, 90), st.integers(1, 9)),
        min_size=1,
        max_size=25,
    )
)
def test_best_chain_score_matches_quadratic_dynamic_programming(match_specs):
    def gap_penalty(prev_match, next_match):
        gap_lengths = (
            next_match.start - prev_match.end,
            next_match.source_start - prev_match.source_end,
        )
        return GAP_COST * sum(gap_lengths) if min(gap_lengths) >= 0 else float("inf")

    best_scores = {}
    for match in sorted(
        Match(start, start + length, source_start, source_start + length)
        for start, source_start, length in match_specs
    ):
        best_scores[match] = (
            match.end
            - match.start
            + max(
                [
                    0,
                    *(
                        best_scores[prev_match] - gap_penalty(prev_match, match)
                        for prev_match in best_scores
                    ),
                ]
            )
        )
    chains = find_collinear_chains(list(best_scores))
    assert sorted(match for chain in chains for match in chain) == list(best_scores)
    matched_length = sum(match.end - match.start for match in chains[0])
    assert matched_length - sum(
        gap_penalty(*pair) for pair in pairwise(chains[0])
    ) == max(best_scores.values())


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.dictionaries(
        st.integers(10, 79), st.sampled_from(["", "new", "two words"]), max_size=15
    )
)
def test_reported_edits_are_upper_bound_on_edit_distance(replacements):
    source = generate_text(80, "source").split()
    words = replace_words(" ".join(source), replacements).split()
    (alignment,) = align_chain([Match(2, 10, 2, 10)], words, source, 0.8)
    assert (
        edit_distance(
            words[alignment.start : alignment.end],
            source[alignment.source_start : alignment.source_end],
        )
        <= alignment.edits
    )
    assert alignment.start == 0 and alignment.end >= min(replacements, default=80)


@pytest.mark.parametrize("unrelated", [0, 100])
def test_alignment_stops_when_source_ends_or_diverges(unrelated):
    class ReadCountingList(UserList):
        reads = 0

        def __getitem__(self, index):
            self.reads += 1
            return self.data[index]

    words = ReadCountingList(range(200))
    source = [*range(60), -1, -2, -3, *range(1000, 1000 + unrelated)]
    assert list(align_chain([Match(0, 7, 0, 7)], words, source, 0.8)) == [
        Match(0, 60, 0, 60)
    ]
    assert words.reads <= 60 + 12


def test_detects_edited_passages_and_ignores_short_or_intra_document_repeats(spark):
    passage = generate_text(200, "passage").split()
    internal_repeat = generate_text(60, "own")
    texts = [
        " ".join(passage),
        f"{generate_text(30, 1)} {replace_words(' '.join(passage), {30: 'new', 60: '', 90: 'two words', 150: 'new'})} {generate_text(30, 2)}",
        " ".join([*passage[:45], generate_text(15, "inserted"), *passage[45:90]]),
        " ".join([generate_text(30, 3), *passage[100:149], generate_text(30, 4)]),
        " ".join([generate_text(30, 5), *passage[100:150], generate_text(30, 6)]),
        f"{internal_repeat} {internal_repeat}",
    ]
    actual = collect_rows(
        find_repeated_passages(documents(spark, enumerate(texts))), *PASSAGE_COLUMNS
    )
    assert actual == [
        (1, 30, 230, 0, 0, 200, 5),
        (2, 0, 105, 0, 0, 90, 15),
        (4, 30, 80, 0, 100, 150, 0),
    ]


def test_recall_is_high_with_every_tenth_word_replaced(spark):
    originals = [generate_text(100, seed) for seed in range(100)]
    copies = [
        replace_words(text, dict.fromkeys(range(5, 100, 10), "other"))
        for text in originals
    ]
    actual = collect_rows(
        find_repeated_passages(documents(spark, enumerate(originals + copies))),
        *PASSAGE_COLUMNS,
    )
    assert len(actual) >= 90
    assert all(
        source_id == doc_id - 100 and end - start >= 95
        for doc_id, start, end, source_id, *_ in actual
    )


def test_detects_repeat_whose_seeds_first_occur_in_shorter_matches(spark):
    passage = generate_text(60, "passage").split()
    fragments = [" ".join(passage[:45]), " ".join(passage[15:])]
    texts = [
        *fragments,
        " ".join(passage),
        *fragments,
        " ".join([generate_text(9, 1), *passage, generate_text(9, 2)]),
    ]
    assert collect_rows(
        find_repeated_passages(documents(spark, enumerate(texts))), *PASSAGE_COLUMNS
    ) == [(5, 9, 69, 2, 0, 60, 0)]


def test_detects_edited_repeat_whose_seeds_first_occur_in_shorter_matches(spark):
    # The edited copies are synthetic.
    texts, expected = [], []
    for pos in range(5, 55):
        passage = generate_text(60, f"passage {pos}")
        fragments = [" ".join(passage.split()[:45]), " ".join(passage.split()[15:])]
        expected.append((len(texts) + 5, 9, 69, len(texts) + 2, 0, 60, 1))
        texts += [
            *fragments,
            passage,
            *fragments,
            f"{generate_text(9, pos)} {replace_words(passage, {pos: 'new'})} {generate_text(9, -pos)}",
        ]
    assert (
        collect_rows(
            find_repeated_passages(documents(spark, enumerate(texts))), *PASSAGE_COLUMNS
        )
        == expected
    )


def test_detects_edited_passages_made_of_frequent_lines(spark):
    # The lines and edited copies are synthetic.
    rng = random.Random(3)
    lines = [generate_text(12, seed) for seed in range(14)]
    originals = [" ".join(rng.sample(lines, 6)) for _ in range(400)]
    copies = [replace_words(text, {36: "other"}) for text in originals[-40:]]
    actual = collect_rows(
        find_repeated_passages(documents(spark, enumerate(originals + copies))),
        *PASSAGE_COLUMNS,
    )
    assert covered_words(actual) >= {
        (doc_id, pos) for doc_id in range(400, 440) for pos in range(72)
    }


@pytest.mark.parametrize("between", [0, 40, 400])
def test_removes_all_copies_of_edited_passage_from_one_document(spark, between):
    # The edited copies are synthetic.
    passage = generate_text(60, "passage")
    fillers = [generate_text(between, seed) for seed in range(10)]
    copies = " ".join(
        f"{replace_words(passage, {30: 'other'})} {filler}" for filler in fillers
    )
    deduplicated_df = remove_repeated_passages(
        documents(spark, [(1, passage), (2, copies)]), report_column="report"
    )
    source_row, copy_row = deduplicated_df.orderBy("doc_id").collect()
    assert source_row.text == passage
    assert (copy_row.report.removed_words, copy_row.text.split()) == (
        600,
        " ".join(fillers).split(),
    )


def test_detects_all_exact_repeats_in_spliced_and_periodic_texts_without_false_positives(
    spark, many_partitions
):
    rng = random.Random(7)
    rules = PassageRules(min_words=20, seed_words=4, seed_window=6)
    fragments = [
        *(generate_text(rng.randint(3, 15), n) for n in range(12)),
        "ha " * 25,
        "a b c " * 6,
    ]
    texts = [
        " ".join(
            [
                *rng.choices(fragments, k=5),
                generate_text(5, -n),
                *rng.choices(fragments, k=2),
            ]
        )
        for n in range(150)
    ]
    actual = collect_rows(
        find_repeated_passages(documents(spark, enumerate(texts)), rules),
        *PASSAGE_COLUMNS,
    )
    assert covered_words(actual) >= exactly_repeated_words(enumerate(texts), 20) > set()
    for doc_id, start, end, source_id, source_start, source_end, edits in actual:
        spans = (
            texts[doc_id].split()[start:end],
            texts[source_id].split()[source_start:source_end],
        )
        assert source_id < doc_id and len(spans[0]) >= 20
        assert edit_distance(*spans) <= edits <= max(map(len, spans)) / 5


def test_passage_count_is_bounded_for_long_periodic_texts(spark):
    texts = [
        phrase * (30_000 // len(phrase.split()))
        for phrase in ("ha ", f"{generate_text(6, 'phrase')} ")
        for _ in range(2)
    ]
    actual = collect_rows(
        find_repeated_passages(documents(spark, enumerate(texts))), *PASSAGE_COLUMNS
    )
    assert covered_words(actual) == {
        (doc_id, pos) for doc_id in (1, 3) for pos in range(30_000)
    }
    assert len(actual) < 2 * 30_000 / 20


def test_removes_only_repeated_passages_from_edge_case_rows(spark):
    full_text = EDGE_CASE_ROWS[4][1]
    suffix = " ".join(EDGE_CASE_ROWS[-1][1].split()[-60:])
    copies = [
        (8, f"\n é  {full_text}\t\tend \n"),
        (9, full_text),
        (9, full_text),
        (9, "unrelated"),
        (None, full_text),
        (10, suffix),
    ]
    docs_df = with_conflicting_columns(documents(spark, [*EDGE_CASE_ROWS, *copies]))
    deduplicated_df = remove_repeated_passages(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    changed_rows = [
        (2**63 - 1, EDGE_CASE_ROWS[-1][1].removesuffix(suffix)),
        (8, "\n é  end \n"),
        (9, ""),
        (9, ""),
    ]
    assert Counter(collect_rows(deduplicated_df)) == Counter(
        (*row, *CONFLICTING_COLUMN_NAMES)
        for row in [*EDGE_CASE_ROWS[:-1], *changed_rows, *copies[3:]]
    )


def test_empty_input_returns_no_rows(no_docs):
    assert collect_rows(remove_repeated_passages(no_docs, report_column="report")) == []


def test_rejects_seed_span_longer_than_min_passage():
    with pytest.raises(ValueError, match="long enough"):
        PassageRules(min_words=20, seed_words=8, seed_window=16)


def test_removes_repeated_passages_from_sample_corpus(spark, sample_dir):
    texts = dict(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    result = queries.deduplicated_passages(spark, sample_dir).collect()
    covered_positions = covered_words(
        (row.doc_id, passage.first_word, passage.end_word)
        for row in result
        for passage in row.passages
    )
    assert exactly_repeated_words(texts.items(), 50) <= covered_positions
    assert {doc_id for doc_id, _ in covered_positions} <= {
        doc_id for doc_id, _ in exactly_repeated_words(texts.items(), 15)
    }
    assert len(result) == len(texts)
    for row in result:
        words = texts[row.doc_id].encode().split()
        remaining_words = [
            word
            for pos, word in enumerate(words)
            if (row.doc_id, pos) not in covered_positions
        ]
        assert (row.text.encode().split(), row.removed_words) == (
            remaining_words,
            len(words) - len(remaining_words),
        )
