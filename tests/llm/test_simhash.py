"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from bucketmeter.llm import queries
from bucketmeter.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)
from tests.comparing import collect_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    make_df,
    read_sample_rows,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(bits))) for bits in zip(*hashes)),
        2,
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        components.update(
            dict.fromkeys(components[a] | components[b], components[a] | components[b])
        )
    return components


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_duplicate_groups(records):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in records]
    distinct_fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = find_connected_components(
        distinct_fingerprints, find_near_duplicate_pairs(distinct_fingerprints, 3)
    )
    docs_with_id = [pair for pair in doc_fingerprints if pair[0] is not None]
    return [
        (
            i,
            fingerprint,
            min(
                (j for j, other in docs_with_id if other in components[fingerprint]),
                default=None,
            ),
        )
        for i, fingerprint in doc_fingerprints
    ]


@pytest.mark.parametrize("distance", [1, 3, 6])
def test_components_match_brute_force_with_skewed_buckets(spark, distance):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(40):
        fingerprint = rng.getrandbits(64)
        for _ in range(6):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
            )
            fingerprints.add(fingerprint)
    fingerprints |= {rng.getrandbits(12) << 52 | rng.getrandbits(1) for _ in range(150)}
    fingerprints |= {rng.getrandbits(20) | 2**63 - 2**30 for _ in range(150)}
    fingerprints = {value - 2**63 for value in fingerprints}
    edges = collect_rows(
        link_fingerprints(
            make_df(spark, zip(fingerprints), "fingerprint long"),
            distance,
            block_size=16,
        )
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_dense_component_does_not_emit_all_pairwise_edges(spark):
    edges = collect_rows(
        link_fingerprints(make_df(spark, zip(range(512)), "fingerprint long"), 3)
    )
    assert len(edges) < len(find_near_duplicate_pairs(range(512), 3)) / 5


def test_edge_case_rows_match_reference(odd_docs):
    actual = collect_rows(
        find_near_duplicate_groups(odd_docs), "doc_id", "fingerprint", "component_id"
    )
    assert Counter(
        (i, fingerprint % 2**64, component_id)
        for i, fingerprint, component_id in actual
    ) == Counter(reference_duplicate_groups(EDGE_CASE_ROWS))


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    blank_duplicates = [(2, ""), (3, " \t\n"), (None, None)]
    assert Counter(collect_rows(deduplicated_df)) == Counter(
        {
            (*row, *CONFLICTING_COLUMN_NAMES)
            for row in EDGE_CASE_ROWS
            if row not in blank_duplicates
        }
    )


def test_empty_input_returns_no_groups(no_docs):
    assert collect_rows(find_near_duplicate_groups(no_docs)) == []


def test_sample_corpus_matches_reference(spark, sample_dir):
    expected = reference_duplicate_groups(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert any(doc_id != component_id for doc_id, _, component_id in expected)
    expected_hex = sorted(
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    )
    assert collect_rows(queries.simhash_groups(spark, sample_dir)) == expected_hex
