"""Test minimax sharding against a dynamic programming reference implementation."""

import random
import zlib
from bisect import bisect_right
from collections import Counter
from itertools import accumulate

import pytest

from bucketmeter.llm import queries
from bucketmeter.llm.sharding import (
    find_minimax_boundaries,
    shard_documents,
    write_shards,
)
from tests.comparing import collect_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    documents,
    make_df,
    read_sample_rows,
)


def optimal_max_shard_load(sizes, num_shards):
    prefix_sums = [0, *accumulate(sizes)]
    best_loads = prefix_sums
    for _ in range(num_shards - 1):
        best_loads = [
            min(
                max(best_loads[split], end - prefix_sums[split])
                for split in range(n + 1)
            )
            for n, end in enumerate(prefix_sums)
        ]
    return best_loads[-1]


def compute_shard_loads(shard_size_pairs):
    totals = Counter()
    for shard, size in shard_size_pairs:
        totals[shard] += size
    return totals


def assert_contiguous_slots(assignments):
    counts = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == sorted(
        (shard, slot) for shard, count in counts.items() for slot in range(count)
    )


@pytest.mark.parametrize(
    ("shards", "tail", "count"),
    [(1, 2.0, 9), (5, 3.0, 200), (8, 0.6, 200), (8, 1.0, 3)],
)
def test_boundaries_minimize_max_shard_load(spark, shards, tail, count):
    rng = random.Random(shards)
    sort_keys = sorted({-(2**63), 2**63 - 1, *rng.sample(range(-5000, 5000), count)})
    groups = [(sort_key, int(10 * rng.paretovariate(tail))) for sort_key in sort_keys]
    boundaries = find_minimax_boundaries(
        make_df(spark, groups, "place long, size long"), shards, stretches_per_pass=16
    )
    assert len(boundaries) < shards
    shard_loads = compute_shard_loads(
        (bisect_right(boundaries, sort_key), size) for sort_key, size in groups
    )
    assert max(shard_loads.values()) == optimal_max_shard_load(
        [size for _, size in groups], shards
    )


def test_skewed_text_stays_in_one_shard_and_other_shards_are_balanced(
    spark, many_partitions
):
    records = [
        (doc_id, "same" if doc_id % 3 == 0 else f"{doc_id:04}")
        for doc_id in range(1050)
    ]
    sharded_rows = collect_rows(
        shard_documents(documents(spark, records), 8), "shard", "slot", "size"
    )
    assert compute_shard_loads((shard, size) for shard, _, size in sharded_rows) == {
        0: 1750
    } | dict.fromkeys(range(1, 8), 500)
    assert_contiguous_slots([row[:2] for row in sharded_rows])


def test_write_shards_preserves_edge_case_rows_and_columns(spark, odd_docs, tmp_path):
    write_shards(shard_documents(odd_docs, 3), f"{tmp_path}/shards")
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert Counter(collect_rows(written_df, "document.*")) == Counter(
        (*row, *CONFLICTING_COLUMN_NAMES) for row in EDGE_CASE_ROWS
    )
    assert_contiguous_slots(collect_rows(written_df, "shard", "slot"))
    assert len(set(collect_rows(written_df.filter("size = 1"), "shard"))) == 1


def test_empty_input_returns_no_rows(no_docs):
    assert collect_rows(shard_documents(no_docs, 8)) == []


def test_sample_corpus_is_optimally_sharded(spark, sample_dir):
    texts = {
        doc_id: text.encode()
        for doc_id, text in sorted(
            read_sample_rows(sample_dir, "documents", "doc_id", "text")
        )
    }
    sharded_rows = collect_rows(
        queries.balanced_shards(spark, sample_dir),
        "doc_id",
        "size",
        "text_crc32",
        "shard",
        "slot",
    )
    assert [row[:3] for row in sharded_rows] == [
        (i, len(text) + 1, zlib.crc32(text)) for i, text in texts.items()
    ]
    assert len({(texts[row[0]], row[3]) for row in sharded_rows}) == len(
        set(texts.values())
    )
    assert_contiguous_slots([row[3:] for row in sharded_rows])
    group_sizes = compute_shard_loads((text, len(text) + 1) for text in texts.values())
    assert max(
        compute_shard_loads((row[3], row[1]) for row in sharded_rows).values()
    ) == optimal_max_shard_load(group_sizes.values(), 8)
