"""Near-duplicate detection using SimHash (Charikar, STOC 2002) and deletion-variant signatures.

If two fingerprints within Hamming distance ``d`` are split into ``d // 2 + 1`` segments, some segment differs in at
most one bit. Fingerprints that share a segment value form a *cell*. Each cell is indexed under every variant of its
value with one bit replaced by a wildcard, and an equi-join on those signatures pairs neighbouring cells. Candidate
pairs are then verified within each cell and between neighbours. The search has no false negatives.
"""

from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from bucketmeter.llm.components import label_components, find_local_components
from bucketmeter.llm.documents import (
    document_key,
    select_document_columns,
    unique_column_name,
)
from bucketmeter.llm.skew import salted_join
from bucketmeter.llm.tasks import Batches, map_batches, map_rows
from bucketmeter.operators.joins import sparse_salted_join
from bucketmeter.session import materialize

FINGERPRINT_BITS = 64
BLOCK_SIZE = 1024

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint``, ``component_id``, ``is_first`` and ``doc_key`` for each input row.

    Two fingerprints are linked if their Hamming distance is at most ``max_distance``. ``component_id`` is the
    smallest id in the connected component, and ``is_first`` marks the document with that id.

    Texts are never truncated. Null, empty and blank texts have fingerprint 0 and are linked like any other.
    Duplicate rows get the same result. Rows with a null id are included but sort last, and a group of only such rows
    has a null ``component_id``. Ties are broken by text digest. Empty input produces empty output, and other columns
    are ignored.
    """
    fingerprints = materialize(fingerprint_documents(docs, shingle_words))
    min_aggs = F.min("doc_id").alias("doc_id"), F.min("doc_key").alias("doc_key")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(*min_aggs)
    )
    labels = label_components(
        link_fingerprints(distinct_fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    labelled = distinct_fingerprints.join(labels.hint("merge"), "fingerprint", "left")
    labelled = materialize(
        labelled.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    canonical = (
        labelled.groupBy("component")
        .agg(*min_aggs)
        .toDF("component", "component_id", "first_key")
    )
    lookup = sparse_salted_join(
        labelled.select("fingerprint", "component"), canonical, ["component"]
    ).drop("component")
    groups = sparse_salted_join(fingerprints, lookup, ["fingerprint"])
    return groups.selectExpr(
        "doc_id",
        "fingerprint",
        "component_id",
        "doc_key = first_key AS is_first",
        "doc_key",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one copy of the first document in each ``find_near_duplicate_groups`` group, preserving all columns."""
    key_col = unique_column_name(docs, "doc_key")
    canonical = (
        find_near_duplicate_groups(docs, shingle_words, max_distance)
        .filter("is_first")
        .select("doc_key")
        .toDF(key_col)
    )
    canonical_docs = docs.withColumn(key_col, document_key()).join(
        canonical, key_col, "left_semi"
    )
    return canonical_docs.dropDuplicates([key_col]).drop(key_col)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash: the bits set in over half of its shingles' XXH64 hashes, as a signed integer.

    Words are split on ASCII whitespace and only A-Z are lowercased. A text shorter than ``shingle_words`` is treated
    as a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxh64_digest, shingles, repeat(_HASH_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    while batch := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bit_counts += (
            np.unpackbits(np.frombuffer(batch, np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - width + 1).tobytes(), signed=True
    )


def fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return the ``doc_key``, ``doc_id`` and ``fingerprint`` of each row."""
    if shingle_words < 1:
        raise ValueError(f"a shingle has at least one word, not {shingle_words}")

    def compute_fingerprint(text: bytes) -> dict:
        return {"fingerprint": fingerprint(text, shingle_words)}

    return map_rows(
        select_document_columns(docs), compute_fingerprint, ["text"], "fingerprint long"
    )


def link_fingerprints(
    distinct_fingerprints: DataFrame, max_distance: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return edges (``a``, ``b``) that give the same connected components as linking all pairs within ``max_distance``.

    Large cells are compared in blocks of about ``block_size`` fingerprints, distributed across the cluster. Each
    comparison emits only a spanning forest, so a dense group does not produce an edge for every pair.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            f"the distance must lie between 0 and {FINGERPRINT_BITS - 1}, not {max_distance}"
        )
    num_segments = max_distance // 2 + 1
    boundaries = [
        FINGERPRINT_BITS * segment // num_segments
        for segment in range(num_segments + 1)
    ]
    masks = [
        np.uint64(2**end - 2**start).astype(np.int64).item()
        for start, end in pairwise(boundaries)
    ]
    values = F.array(*(F.col("fingerprint").bitwiseAND(mask) for mask in masks))
    members = distinct_fingerprints.select(
        "fingerprint", F.posexplode(values).alias("segment", "value")
    )
    cells = (
        members.groupBy("segment", "value")
        .count()
        .withColumn("blocks", F.ceil(F.col("count") / block_size))
    )
    cells = materialize(cells)

    blocks = (
        salted_join(members, cells.filter("blocks > 1"), cells.drop("blocks"), "left")
        .groupBy(
            "segment",
            "value",
            F.expr("pmod(xxhash64(fingerprint), coalesce(blocks, 1))").alias("block"),
        )
        .agg(F.collect_list("fingerprint"))
    )
    block_pairs = (
        _get_candidate_cell_pairs(cells, boundaries)
        .withColumn("a_block", F.expr("explode(sequence(0, a_blocks - 1))"))
        .withColumn(
            "b_block",
            F.expr(
                "explode(sequence(if(a_value = b_value, a_block, 0), b_blocks - 1))"
            ),
        )
    )
    for side in "ab":
        join_keys = ["segment", f"{side}_value", f"{side}_block"]
        block_pairs = block_pairs.join(
            blocks.toDF(*join_keys, side).hint("merge"), join_keys
        )
    matched_pairs = block_pairs.filter(
        f"exists(a, x -> exists(b, y -> bit_count(x ^ y) BETWEEN 1 AND {max_distance}))"
    )

    def build_edges(batches: Batches) -> Batches:
        for batch in batches:
            pairs = zip(batch["a"], batch["b"])
            forests = [
                _spanning_forest(a.values.to_numpy(), b.values.to_numpy(), max_distance)
                for a, b in pairs
            ]
            yield pa.record_batch(
                [np.concatenate(endpoints) for endpoints in zip(*forests)], ["a", "b"]
            )

    return map_batches(matched_pairs.select("a", "b"), build_edges, "a long, b long")


def _get_candidate_cell_pairs(cells: DataFrame, boundaries: list[int]) -> DataFrame:
    """Pair cells that share a signature, and pair each cell containing multiple fingerprints with itself.

    At most two cells can share a signature.
    """
    segment = F.col("segment")
    positions = F.sequence(
        F.lit(boundaries)[segment], F.lit(boundaries)[segment + 1] - 1
    )
    variants = cells.withColumn("wildcard", F.explode(positions))
    variants = variants.withColumn("rest", F.expr("value & ~shiftleft(1L, wildcard)"))
    signature_cols = ["segment", "wildcard", "rest"]
    zero_bit_variants = variants.filter("value = rest").selectExpr(
        *signature_cols, "blocks AS a_blocks"
    )
    one_bit_variants = variants.filter("value != rest").selectExpr(
        *signature_cols, "blocks AS b_blocks"
    )
    neighbours = zero_bit_variants.join(
        one_bit_variants.hint("merge"), signature_cols
    ).selectExpr(
        "segment",
        "rest AS a_value",
        "rest | shiftleft(1L, wildcard) AS b_value",
        "a_blocks",
        "b_blocks",
    )
    return neighbours.union(
        cells.filter("count > 1").select(
            "segment", "value", "value", "blocks", "blocks"
        )
    )


def _spanning_forest(
    a: np.ndarray, b: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    left, right = np.nonzero(
        np.bitwise_count((a[:, None] ^ b).view(np.uint64)) <= max_distance
    )
    return find_local_components(a[left], b[right])
