"""Best-fit-decreasing packing of documents into training sequences (Ding et al., ICML 2024).

Pieces of equal length are interchangeable, so the packing plan is computed from a histogram of piece lengths.
Each piece is then assigned to a sequence by its rank among pieces of the same length. The result is equivalent
to a single sequential pass over all pieces, regardless of how the corpus is partitioned.
"""

from collections import deque
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bucketmeter.llm.documents import select_document_columns, unique_column_name
from bucketmeter.llm.ordering import with_exclusive_prefix_sum
from bucketmeter.llm.tasks import Batches, to_binary_array, map_batches, slice_batches
from bucketmeter.llm.tokens import encoder_for, broadcast_tokenizer
from bucketmeter.session import materialize_as_table

_PIECE_COLUMNS = ("doc_id", "piece", "start", "length")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int,
    carry: Sequence[Column | str] = ("token_ids",),
) -> DataFrame:
    """Tokenize documents, split only those that exceed ``capacity``, and assign each piece to a sequence.

    Returns one row per piece with ``doc_id``, ``piece``, its ``start`` and ``length`` in the document, the ``carry``
    expressions, and its assigned ``sequence_id`` and ``offset``. The ``carry`` expressions are computed from
    ``token_ids`` before any shuffle.

    Every input row is packed, including duplicates and rows with a null ID. Null or empty text is encoded as a single
    ``end_id`` token. Pieces of equal length are placed in ascending ID order. Empty input produces an empty result,
    and extra input columns are ignored.
    """
    pieces = split_into_pieces(docs, tokenizer_path, end_id, capacity).select(
        *_PIECE_COLUMNS, *carry
    )
    return assign_pieces_to_sequences(pieces, capacity).select(
        *pieces.columns, "sequence_id", "offset"
    )


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split its ``token_ids`` into pieces of ``capacity`` tokens.

    The first piece of a document may be shorter.
    """
    if capacity < 1:
        raise ValueError(f"a sequence holds at least one token, not {capacity}")
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(batches: Batches) -> Batches:
        encoder = encoder_for(tokenizer.value)
        for batch in slice_batches(batches, "text"):
            token_ids, bounds = encoder.encode(batch["text"], end_id)
            piece_counts = -(-np.diff(bounds) // capacity)
            row = np.repeat(np.arange(len(batch)), piece_counts)
            piece = np.arange(len(row)) - (np.cumsum(piece_counts) - piece_counts)[row]
            offsets = np.append(
                0, bounds[row + 1] - (piece_counts[row] - 1 - piece) * capacity
            )
            columns = [
                batch["doc_id"].take(row),
                piece.astype(np.int32),
                offsets[:-1] - bounds[row],
                np.diff(offsets),
            ]
            yield pa.record_batch(
                [*columns, to_binary_array(token_ids, offsets)],
                [*_PIECE_COLUMNS, "token_ids"],
            )

    schema = "doc_id long, piece int, start long, length long, token_ids binary"
    return map_batches(
        select_document_columns(docs).drop("doc_key"), tokenize_and_split, schema
    )


def assign_pieces_to_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` columns using best-fit-decreasing packing.

    Each input row must have ``doc_id``, ``piece`` and a ``length`` between 1 and ``capacity``.
    """
    pieces = materialize_as_table(pieces)
    plan = plan_best_fit(dict(pieces.groupBy("length").count().collect()), capacity)
    plan_table = pa.table(
        list(np.array(plan, np.int64).reshape(-1, len(Placement._fields)).T),
        Placement._fields,
    )
    step_col = unique_column_name(pieces, "step")
    rank_col = unique_column_name(pieces, "rank")
    steps = pieces.sparkSession.createDataFrame(plan_table).select(
        F.struct("*").alias(step_col)
    )
    ranked = with_exclusive_prefix_sum(
        pieces, rank_col, F.lit(1), order=["doc_id", "piece"], within=["length"]
    )

    step = F.col(step_col)
    idx = F.col(rank_col) - step["first_rank"]
    # Broadcast the plan: its size is bounded by a function of capacity, regardless of corpus size.
    joined = ranked.join(
        F.broadcast(steps),
        (F.col("length") == step["length"]) & (idx >= 0) & (idx < step["pieces"]),
    )
    placement_columns = {
        "sequence_id": step["first_sequence"]
        + F.call_function("div", idx, step["per_sequence"]),
        "offset": step["offset"] + idx % step["per_sequence"] * step["length"],
    }
    return joined.withColumns(placement_columns).drop(step_col, rank_col)


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Concatenate the pieces' ``token_ids`` in offset order, returning one row per sequence.

    Each row also includes the ``doc_ids`` and ``offsets`` needed to build attention masks.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    ).alias("pieces")
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.token_ids, X'', (head, tail) -> concat(head, tail)) AS token_ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


class Placement(NamedTuple):
    """A plan step that assigns consecutively ranked pieces of the same length to consecutive sequences.

    Each of those sequences already contains ``offset`` tokens.
    """

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    offset: int


def plan_best_fit(length_counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Build a best-fit-decreasing packing plan from the number of pieces of each length.

    Pieces are placed longest first, each in the sequence with the least free space that can hold it.

    A sequence that receives a piece remains the best fit as long as that length still fits, so a contiguous range of
    sequences with equal free space is handled in one step. Each length adds at most two ranges, and a step at least
    halves a range's free space, so the plan has at most ``2 * capacity * (log2(capacity) + 2)`` steps.
    """
    if not all(length and 0 < length <= capacity for length in length_counts):
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    open_sequences = _OpenSequences(capacity)
    plan = []
    open_sequences.put(capacity, range(sum(length_counts.values())))
    for length in sorted(length_counts, reverse=True):
        num_placed = 0
        while num_remaining := length_counts[length] - num_placed:
            free_space, ids = open_sequences.take_tightest(length)
            per_seq = min(free_space // length, num_remaining)
            num_seqs = min(len(ids), num_remaining // per_seq)
            plan.append(
                Placement(
                    length,
                    num_placed,
                    num_seqs * per_seq,
                    ids.start,
                    per_seq,
                    capacity - free_space,
                )
            )
            open_sequences.put(free_space, ids[num_seqs:])
            open_sequences.put(free_space - per_seq * length, ids[:num_seqs])
            num_placed += num_seqs * per_seq
    return plan


class _OpenSequences:
    """Sequence ID ranges indexed by free space, with a max segment tree over free space for best-fit lookups."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._runs: dict[int, deque[range]] = {}

    def put(self, free_space: int, sequence_ids: range) -> None:
        if sequence_ids and free_space:
            self._runs.setdefault(free_space, deque()).appendleft(sequence_ids)
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, range]:
        node = 1
        while node < self._leaves:
            node = 2 * node if self._largest[2 * node] >= length else 2 * node + 1
        free_space = node - self._leaves
        sequence_ids = self._runs[free_space].popleft()
        self._update(free_space)
        return free_space, sequence_ids

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._largest[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )
