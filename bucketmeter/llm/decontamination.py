"""Detect benchmark contamination in training documents with spaced seeds, using only built-in Spark functions.

A document overlaps a benchmark item if a window of its words aligns with the item with only a few mismatches. Seeds
are hashes of the words selected by a fixed mask whose gaps tolerate substitutions (Burkhardt and Kärkkäinen, 2003).
The masks are chosen so that every such window shares at least one seed with the item.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bucketmeter.functions.planning import once
from bucketmeter.llm.documents import (
    attach,
    select_document_columns,
    prefilter_by_hash,
    unique_column_name,
    split_words,
)
from bucketmeter.operators.joins import lookup_join
from bucketmeter.session import materialize, materialize_as_table


def _hashed_offsets(mask: str) -> list[int]:
    return [offset for offset, flag in enumerate(mask) if flag == "1"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria and seed masks. Raises ``ValueError`` if the masks could miss an overlap.

    Attributes:
        window: Number of consecutive words to compare.
        substitutions: Maximum mismatches per window, including positions beyond the end of either text.
        masks: Patterns with a ``1`` for each hashed word and a ``0`` for each ignored word.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1101111", "110010111")

    def __post_init__(self) -> None:
        placements = [
            {shift + offset for offset in _hashed_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"no mask finds a window whose words {mismatches} were replaced"
                )

    @property
    def reach(self) -> int:
        """Maximum offset of a seed from the start of its window, in words."""
        return self.window - min(map(len, self.masks))


DEFAULT_SEEDS = SpacedSeeds()


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = DEFAULT_SEEDS
) -> DataFrame:
    """Return one row per overlapping pair of document and benchmark item.

    ``first_word`` and ``end_word`` bound the verified seeds in the document, and ``hits`` counts them. A passage
    shared by several items is verified once and reported for each item.
    """
    contexts = _build_benchmark_contexts(benchmark, seeds)
    items = materialize_as_table(
        contexts.select(F.col("context").alias("item_context"), "item_id").distinct()
    )
    items_bytes = items.count() * 8 * (len(items.columns) + 3)
    hits = _find_verified_hits(docs, contexts, seeds)
    return (
        lookup_join(
            hits, items, items_bytes, F.col("context") == F.col("item_context"), "inner"
        )
        .groupBy("doc_key", "doc_id", "item_id")
        .agg(
            F.min("position").alias("first_word"),
            F.max(F.col("position") + F.col("span")).alias("end_word"),
            F.count("*").alias("hits"),
        )
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = DEFAULT_SEEDS
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the ``overlaps`` from ``find_overlaps`` for each input row.

    Texts are split into lowercase alphanumeric words and are never truncated. An item with too few words for a
    window must match in full, and items shorter than every mask are ignored. Null and empty texts never match.
    Rows with a null or duplicate ID are evaluated on their own text, and duplicate items count once per ID. An
    empty benchmark flags no rows. Other columns are ignored.
    """
    joined = (
        select_document_columns(docs)
        .drop("text")
        .join(_group_overlaps_by_document(docs, benchmark, seeds), "doc_key", "left")
    )
    return joined.selectExpr(
        "doc_id",
        "overlaps IS NOT NULL AS contaminated",
        "nvl(overlaps, array()) AS overlaps",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = DEFAULT_SEEDS
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag, preserving all input columns."""
    match_col = unique_column_name(docs, "finding")
    hits = _find_verified_hits(docs, _build_benchmark_contexts(benchmark, seeds), seeds)
    contaminated_keys = materialize(hits.select("doc_key").distinct())
    return (
        attach(docs, contaminated_keys, match_col)
        .filter(F.col(match_col).isNull())
        .drop(match_col)
    )


def _group_overlaps_by_document(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    overlaps = F.sort_array(
        F.collect_list(F.struct("item_id", "first_word", "end_word", "hits"))
    )
    return (
        find_overlaps(docs, benchmark, seeds)
        .groupBy("doc_key")
        .agg(overlaps.alias("overlaps"))
    )


def _build_benchmark_contexts(benchmark: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Return each item's seeds and surrounding words, with a ``context`` hash to deduplicate them across items."""
    item_seeds = _with_seeds(
        benchmark.select(F.col("item_id").cast("long"), "text"), seeds
    )
    min_matches = F.least(
        F.size("words"), F.lit(seeds.window - seeds.substitutions)
    ).alias("needed")
    df = item_seeds.select(
        "item_id",
        F.col("seed").alias("item_seed"),
        _seed_context(seeds).alias("item_words"),
        min_matches,
    )
    # Nulls mark the item's boundaries, but xxhash64 skips them, so replace them with 0.
    words = F.transform("item_words", lambda word: F.coalesce(word, F.lit(0)))
    return df.withColumn("context", F.xxhash64("item_seed", words, "needed"))


def _find_verified_hits(
    docs: DataFrame, contexts: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Return one row per document seed and distinct benchmark ``context`` that matches its surrounding words."""
    index = materialize_as_table(contexts.drop("item_id").distinct())
    index_bytes = (
        index.count() * 8 * (seeds.reach + seeds.window + len(index.columns) + 3)
    )

    doc_seeds = _with_seeds(select_document_columns(docs), seeds)
    hits = prefilter_by_hash(
        doc_seeds, F.col("seed"), index.select("item_seed")
    ).withColumn("words", _seed_context(seeds))
    candidate_pairs = lookup_join(
        hits, index, index_bytes, F.col("seed") == F.col("item_seed"), "inner"
    )
    return candidate_pairs.filter(_max_window_matches(seeds) >= F.col("needed"))


def _with_seeds(df: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Explode each text into one row per mask and valid ``position``, with ``span``, ``seed`` and all ``words``."""
    seed_exprs = [
        f"{len(mask)}, xxhash64({mask_id}, {', '.join(f'get(words, position + {i})' for i in _hashed_offsets(mask))})"
        for mask_id, mask in enumerate(seeds.masks)
    ]
    min_span = min(map(len, seeds.masks))
    return (
        df.withColumn(
            "words",
            once(F.transform(split_words("text"), lambda word: F.xxhash64(word))),
        )
        .drop("text")
        .filter(F.size("words") >= min_span)
        .withColumn(
            "position", F.explode(F.sequence(F.lit(0), F.size("words") - min_span))
        )
        .selectExpr(
            "*", f"stack({len(seed_exprs)}, {', '.join(seed_exprs)}) AS (span, seed)"
        )
        .filter("position + span <= size(words)")
    )


def _seed_context(seeds: SpacedSeeds) -> Column:
    """Return the words covered by any window containing the seed, padded with nulls outside the text."""
    return F.expr(
        f"array({', '.join(f'get(words, position + {i})' for i in range(-seeds.reach, seeds.window))})"
    )


def _max_window_matches(seeds: SpacedSeeds) -> Column:
    """Return the maximum number of matching words in any aligned window of the document and item contexts."""
    matches = F.zip_with(
        "words",
        "item_words",
        lambda word, item_word: F.coalesce(word == item_word, F.lit(False)),
    )
    counts = [
        F.size(F.array_remove(F.slice(matches, i + 1, seeds.window), False))
        for i in range(seeds.reach + 1)
    ]
    return F.array_max(F.array(*counts))
