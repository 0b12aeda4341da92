"""Tests for best-fit packing: comparison with a sequential reference, and token round trips."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bucketmeter.llm import queries
from bucketmeter.llm.packing import assemble_sequences, pack_documents, plan_best_fit
from tests.comparing import collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, read_sample_rows


def sequential_best_fit(lengths, capacity):
    """Return sorted sequence fill sizes from best-fit decreasing, scanning all sequences for each piece."""
    fill_sizes = []
    for length in sorted(lengths, reverse=True):
        candidates = [used for used in fill_sizes if used + length <= capacity]
        if candidates:
            fill_sizes[fill_sizes.index(max(candidates))] += length
        else:
            fill_sizes.append(length)
    return sorted(fill_sizes)


def expected_pieces(records, tokenizer_path, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in records:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        ends = range(len(ids), 0, -capacity)[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece, start, end - start, ids[start:end].tobytes()


def get_contiguous_fill_sizes(placements):
    fill_sizes = defaultdict(int)
    for seq_id, offset, length in sorted(placements):
        assert offset == fill_sizes[seq_id]
        fill_sizes[seq_id] += length
    return sorted(fill_sizes.values())


@settings(max_examples=300, deadline=None, database=None)
@given(st.data(), st.integers(1, 40))
def test_plan_matches_sequential_best_fit(data, capacity):
    counts = data.draw(st.dictionaries(st.integers(1, capacity), st.integers(1, 30)))
    plan = plan_best_fit(counts, capacity)
    placements = [
        (
            first_seq_id + i // pieces_per_seq,
            offset + i % pieces_per_seq * length,
            length,
        )
        for length, _, num_pieces, first_seq_id, pieces_per_seq, offset in plan
        for i in range(num_pieces)
    ]
    assert get_contiguous_fill_sizes(placements) == sequential_best_fit(
        Counter(counts).elements(), capacity
    )


def test_plan_size_is_bounded_for_large_corpus():
    assert (
        len(plan_best_fit({length: 10**9 // length for length in range(1, 1025)}, 1024))
        < 2 * 1024 * 12
    )


def test_rejects_piece_longer_than_capacity():
    with pytest.raises(ValueError, match="between 1 and 8"):
        plan_best_fit({9: 1}, 8)


def test_edge_case_rows_round_trip_through_packing(
    odd_docs, byte_tokenizer, many_partitions
):
    packed_df = pack_documents(odd_docs, byte_tokenizer, end_id=2, capacity=256)
    sequences = dict(
        collect_rows(assemble_sequences(packed_df), "sequence_id", "token_ids")
    )
    placements = collect_rows(
        packed_df, "doc_id", "piece", "start", "length", "sequence_id", "offset"
    )
    recovered = [
        (*piece, n, sequences[seq_id][4 * offset : 4 * (offset + n)])
        for *piece, n, seq_id, offset in placements
    ]
    assert Counter(recovered) == Counter(
        expected_pieces(EDGE_CASE_ROWS, byte_tokenizer, 256)
    )
    assert max(map(len, sequences.values())) == 4 * 256


def test_empty_input_produces_no_pieces(no_docs, byte_tokenizer):
    assert (
        collect_rows(pack_documents(no_docs, byte_tokenizer, end_id=2, capacity=8))
        == []
    )


def test_sample_corpus_matches_sequential_best_fit(spark, sample_dir, byte_tokenizer):
    actual = collect_rows(queries.packed_pieces(spark, sample_dir))
    expected = list(
        expected_pieces(
            read_sample_rows(sample_dir, "documents", "doc_id", "text"),
            byte_tokenizer,
            1024,
        )
    )
    assert [row[:5] for row in actual] == sorted(
        (*piece, zlib.crc32(ids)) for *piece, ids in expected
    )
    fill_sizes = get_contiguous_fill_sizes(
        (seq_id, offset, length) for *_, length, _, seq_id, offset in actual
    )
    assert fill_sizes == sequential_best_fit([piece[3] for piece in expected], 1024)
