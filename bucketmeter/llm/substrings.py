"""Find and remove passages that are exact or near duplicates of text in an earlier document.

1. Extract winnowed word k-mers from each document as seeds (Schleimer, Wilkerson and Aiken, 2003).
2. Join each seed to its first occurrence only, so a passage in n documents produces n - 1 pairs instead of n^2.
3. Chain each document's anchors by source, and align each chain against an excerpt of that source.
4. A duplicate can be missed if its seeds first occur in other, shorter matches. Hash the affected windows in full
   and join them the same way, which guarantees that every exact duplicate is found.
5. For near duplicates of that kind, compare each uncovered span of shared seeds with all distinct spans that have
   the same first and last seed. Align it against the earlier documents containing each maximal subset of its seeds.

To handle skew, seeds and excerpts are counted before joining and hot keys are salted by frequency. The data
collected for a document is bounded by that document's length.
"""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bucketmeter.functions.planning import once
from bucketmeter.llm.documents import (
    attach,
    select_document_columns,
    prefilter_by_hash,
    unique_column_name,
)
from bucketmeter.llm.passages import (
    Passage,
    PassageRules,
    align_document,
    build_chains,
    seeds_of,
    stretches_of,
)
from bucketmeter.llm.skew import salted_join
from bucketmeter.llm.tasks import map_rows
from bucketmeter.session import materialize, materialize_as_table

DEFAULT_RULES = PassageRules()

_SEEDS_SCHEMA = "position array<int>, seed array<long>, earlier array<int>"
_CHAINS_SCHEMA = (
    "chains array<struct<source_id: long, offset: int, end: int, matches: binary>>"
)
_SHARED_SEEDS_SCHEMA = (
    "shared struct<position: array<int>, seed: array<long>, uncovered: array<byte>, wanted: array<byte>, "
    "run_start: array<int>, run_end: array<int>>"
)
_SPANS_SCHEMA = "stretches array<struct<seeds: array<long>, extent: int, ends: array<int>, open_ends: array<int>>>"


def find_repeated_passages(
    docs: DataFrame, rules: PassageRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per passage that also appears in a document with a smaller id.

    The output has ``doc_id``, ``first_word`` and ``end_word``, the same three columns for the source, ``edits`` and
    ``doc_key``. Passages within a document may overlap. Words are split on ASCII whitespace, compared with A-Z
    lowercased, and indexed from 0.

    Texts are never truncated; null and empty texts have no passages. Duplicates within a document or between rows
    with the same id are not reported. Rows with a null id and extra columns are ignored. Empty input returns an
    empty DataFrame.
    """
    texts = select_document_columns(docs).dropna()
    seeds = materialize(
        map_rows(
            texts.drop("doc_key"),
            partial(seeds_of, rules=rules),
            ["text"],
            _SEEDS_SCHEMA,
        )
    )
    first_pass = materialize(
        _align_documents(
            _find_anchors(seeds).filter("doc_id != source_id OR earlier > 0"),
            texts,
            rules,
        )
    )
    second_pass = _align_documents(
        _find_additional_anchors(_find_candidate_spans(first_pass, rules)), texts, rules
    )

    fields = [
        F.col("passage")[index].alias(name)
        for index, name in enumerate(Passage._fields)
    ]
    passages = (
        first_pass.union(second_pass)
        .withColumn("passage", F.explode("passages"))
        .select("doc_key", "doc_id", *fields)
    )
    return _drop_nested_passages(
        passages.unionByName(
            _find_duplicate_windows(first_pass.drop("passages", "shared"), rules)
        )
    )


def remove_repeated_passages(
    docs: DataFrame,
    rules: PassageRules = DEFAULT_RULES,
    report_column: str | None = None,
) -> DataFrame:
    """Remove the passages found by ``find_repeated_passages`` from ``text``, preserving all rows and columns.

    The first document containing a passage keeps it. Each word is removed along with its trailing whitespace, and
    the rest of the text is unchanged. If ``report_column`` is set, that column receives a struct of the row's
    ``removed_words`` and ``passages``.
    """
    passages = F.sort_array(F.collect_list(F.struct(*Passage._fields))).alias(
        "passages"
    )
    passages_by_doc = materialize(
        find_repeated_passages(docs, rules).groupBy("doc_key").agg(passages)
    )
    match_col, segments_col, retained_col = (
        unique_column_name(docs, name) for name in ("finding", "units", "kept")
    )
    duplicates = F.col(match_col)["passages"]

    # Prepend a space so that segment 0 is always the leading whitespace and word n is segment n + 1.
    segments = F.when(
        duplicates.isNotNull(),
        F.regexp_extract_all(F.concat(F.lit(" "), "text"), F.lit(r"\S+\s*|\s+"), 0),
    )
    removed_indices = F.flatten(
        F.transform(
            duplicates,
            lambda passage: F.sequence(passage["first_word"] + 1, passage["end_word"]),
        )
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(segments_col) - 1),
        removed_indices.cast("array<int>"),
    )
    updated_cols = {
        "text": F.coalesce(F.substr(F.array_join(retained_col, ""), F.lit(2)), "text")
    }
    if report_column:
        removed_count = (
            F.when(duplicates.isNull(), 0)
            .otherwise(F.size(segments_col) - F.size(retained_col))
            .alias("removed_words")
        )
        updated_cols[report_column] = F.struct(
            removed_count, F.coalesce(duplicates, F.array()).alias("passages")
        )
    return (
        attach(docs, passages_by_doc, match_col)
        .withColumn(segments_col, segments)
        .withColumn(
            retained_col,
            F.transform(retained_indices, lambda index: F.col(segments_col)[index]),
        )
        .withColumns(updated_cols)
        .drop(match_col, segments_col, retained_col)
    )


def _find_anchors(doc_seeds: DataFrame) -> DataFrame:
    """Join each occurrence of a seed shared by multiple documents to the location of its first occurrence."""
    array_cols = ["position", "seed", "earlier"]
    seeds = doc_seeds.select(
        *doc_seeds.drop(*array_cols).columns, F.inline(F.arrays_zip(*array_cols))
    )
    seed_stats = seeds.groupBy("seed").agg(
        F.expr("min(doc_id) AS source_id"),
        F.expr("min_by(position, if(earlier = 0, doc_id, NULL)) AS source_position"),
        F.expr("count_if(earlier = 0) AS holders"),
        F.expr("count(*) AS count"),
    )
    shared_seeds = materialize_as_table(
        seed_stats.filter("holders > 1").drop("holders")
    )
    return salted_join(
        seeds, shared_seeds.drop("count"), shared_seeds.select("seed", "count")
    )


def _align_documents(
    anchors: DataFrame, texts: DataFrame, rules: PassageRules
) -> DataFrame:
    """Apply ``align_document`` to each document that has anchors."""
    chains = materialize(_build_document_chains(anchors, rules))
    alignment_inputs = (
        _prefilter_texts(texts, chains.select("doc_id"))
        .join(chains.drop("chains").hint("merge"), "doc_id")
        .join(_with_excerpts(chains, texts).hint("merge"), "doc_id", "left")
        .withColumn("chains", F.coalesce("chains", F.array()))
    )
    align = partial(align_document, rules=rules)
    output_schema = (
        f"passages array<array<long>>, {_SHARED_SEEDS_SCHEMA}, {_SEEDS_SCHEMA}"
    )
    return map_rows(
        alignment_inputs, align, ["text", "chains", "repeated"], output_schema
    )


def _find_candidate_spans(aligned: DataFrame, rules: PassageRules) -> DataFrame:
    """Return all documents' spans, covered or not, that consist of seeds occurring in an uncovered span."""
    shared_seeds = aligned.select("doc_key", "doc_id", "shared.*")
    shared_seeds = shared_seeds.select(
        "doc_key", "doc_id", F.inline(F.arrays_zip(*shared_seeds.columns[2:]))
    )
    candidate_seeds = prefilter_by_hash(
        shared_seeds,
        F.xxhash64("seed"),
        shared_seeds.filter("wanted = 1").select(F.xxhash64("seed")),
    )
    flat_seeds = F.flatten(
        F.collect_list(F.array("position", "seed", "uncovered", "run_start", "run_end"))
    )
    seeds_by_doc = candidate_seeds.groupBy("doc_key", "doc_id").agg(
        flat_seeds.alias("shared")
    )
    spans = map_rows(
        seeds_by_doc, partial(stretches_of, rules=rules), ["shared"], _SPANS_SCHEMA
    )
    join_keys = {
        "stretch": F.xxhash64("seeds"),
        "pair": F.expr("xxhash64(seeds[0], element_at(seeds, -1))"),
    }
    return materialize_as_table(
        spans.select("doc_id", F.inline("stretches")).withColumns(join_keys)
    )


def _find_additional_anchors(spans: DataFrame) -> DataFrame:
    """Anchor each uncovered span's endpoints to the earlier documents containing each maximal subset of its seeds.

    Among documents with the same subset, a document is kept only if it has more repeated words around those seeds
    than every document before it.
    """
    uncovered_spans = spans.filter("size(open_ends) > 0")
    query_spans = uncovered_spans.groupBy("pair", "stretch", "seeds").agg(
        F.max("doc_id").alias("last"), F.expr("count(*) count")
    )
    query_spans = materialize_as_table(query_spans)
    earliest_source = F.min(F.struct(F.col("doc_id").alias("id"), "ends")).alias(
        "source"
    )
    source_spans = spans.groupBy("pair", F.col("seeds").alias("held"), "extent").agg(
        earliest_source
    )
    is_subset = "forall(one.common, seed -> array_contains(other.common, seed))"

    def drop_dominated(condition: str) -> Column:
        return F.expr(
            f"filter(partners, one -> NOT exists(partners, other -> {condition} AND {is_subset}))"
        )

    candidates = (
        salted_join(
            source_spans,
            query_spans.drop("count"),
            materialize_as_table(spans.groupBy("pair").count()),
        )
        .filter("source.id < last")
        .groupBy(
            "stretch", F.array_intersect("seeds", "held").alias("common"), "extent"
        )
        .agg(F.min("source").alias("source"))
        .groupBy("stretch")
        .agg(F.collect_list(F.struct("source", "common", "extent")).alias("partners"))
        .withColumn(
            "partners",
            drop_dominated("other.source < one.source AND other.extent >= one.extent"),
        )
    )
    return (
        salted_join(
            uncovered_spans.select("doc_id", "stretch", "open_ends"),
            candidates,
            query_spans.select("stretch", "count"),
        )
        .withColumn(
            "partners", once(F.expr("filter(partners, one -> one.source.id < doc_id)"))
        )
        .select(
            "doc_id",
            "open_ends",
            F.inline(drop_dominated("size(other.common) > size(one.common)")),
        )
        .select(
            "doc_id", "source", F.posexplode("open_ends").alias("index", "position")
        )
        .selectExpr(
            "doc_id",
            "position",
            "source.id AS source_id",
            "source.ends[index % 2] AS source_position",
        )
    )


def _build_document_chains(anchors: DataFrame, rules: PassageRules) -> DataFrame:
    """Return the ``repeated`` seed positions and the ``chains`` of each document that has repeated seeds."""

    def chain_anchors(doc_id: int, flat_anchors: np.ndarray) -> dict:
        anchor_rows = flat_anchors.reshape(-1, 3)
        chains = build_chains(anchor_rows[anchor_rows[:, 0] != doc_id], rules)
        return {
            "doc_id": doc_id,
            "repeated": np.unique(anchor_rows[:, 1]).astype(np.int32),
            "chains": chains,
        }

    # An anchor that points into its own document only marks its position as repeated; it does not start a chain.
    anchors_agg = F.flatten(
        F.collect_list(F.array("source_id", "position", "source_position"))
    ).alias("anchors")
    anchors_by_doc = anchors.groupBy("doc_id").agg(anchors_agg)
    return map_rows(
        anchors_by_doc,
        chain_anchors,
        ["doc_id", "anchors"],
        f"doc_id long, repeated array<int>, {_CHAINS_SCHEMA}",
    )


def _with_excerpts(chains: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the source ``excerpt`` to each chain. Each source is split once, even if many chains reference it."""
    chain_rows = chains.select("doc_id", F.inline("chains"))
    excerpt_keys = ["source_id", "offset", "end"]
    excerpt_counts = materialize_as_table(chain_rows.groupBy(*excerpt_keys).count())
    ranges_by_source = excerpt_counts.groupBy("source_id").agg(
        F.collect_list(F.struct("offset", "end")).alias("ranges")
    )
    excerpts = (
        _prefilter_texts(texts, excerpt_counts.select("source_id"))
        .join(ranges_by_source.hint("merge"), F.col("doc_id") == F.col("source_id"))
        .select(
            "source_id",
            "ranges",
            F.regexp_extract_all("text", F.lit(r"\S+"), 0).alias("words"),
        )
        .select("source_id", "words", F.inline("ranges"))
        .selectExpr(
            *excerpt_keys,
            "binary(array_join(slice(words, offset + 1, end - offset), ' ')) AS excerpt",
        )
    )
    chains_agg = F.collect_list(
        F.struct("source_id", "matches", "offset", "excerpt")
    ).alias("chains")
    return (
        salted_join(chain_rows, excerpts, excerpt_counts)
        .groupBy("doc_id")
        .agg(chains_agg)
    )


def _find_duplicate_windows(windows: DataFrame, rules: PassageRules) -> DataFrame:
    """Merge runs of consecutive windows that exactly match an earlier document into passages.

    Among runs that start within the same window-sized bucket, only the first to start and the last to end are
    kept, because together they cover the rest.
    """
    anchors = (
        _find_anchors(windows)
        .filter("source_id != doc_id")
        .withColumn("shift", F.expr("source_position - position"))
    )
    diagonal_keys = ["doc_key", "doc_id", "source_id", "shift"]
    run_id = F.col("position") - F.dense_rank().over(
        Window.partitionBy(*diagonal_keys).orderBy("position")
    )
    run_bounds = F.min("position").alias("first_word"), (
        F.max("position") + rules.min_words
    ).alias("end_word")
    bucket_window = Window.partitionBy(
        "doc_key", "doc_id", F.expr(f"first_word div {rules.min_words}")
    )
    ranks = [
        F.row_number().over(bucket_window.orderBy(*sort_cols, "first_word"))
        for sort_cols in ([], [F.desc("end_word")])
    ]
    return (
        anchors.repartition("doc_id")
        .withColumn("run", run_id)
        .groupBy(*diagonal_keys, "run")
        .agg(*run_bounds, F.lit(0).alias("edits"))
        .withColumn("rank", F.least(*ranks))
        .filter("rank = 1")
        .withColumns(
            {
                f"source_{name}": F.col(name) + F.col("shift")
                for name in ("first_word", "end_word")
            }
        )
        .withColumnRenamed("source_id", "source_doc_id")
        .drop("shift", "run", "rank")
    )


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    """Drop passages contained in another passage of the same document. The set of covered words is unchanged."""
    doc_window = Window.partitionBy("doc_key").orderBy(
        "first_word", F.desc("end_word"), "edits", *Passage._fields
    )
    prev_max_end = F.max("end_word").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        passages.withColumn("reached", prev_max_end)
        .filter("end_word > nvl(reached, 0)")
        .drop("reached")
    )


def _prefilter_texts(texts: DataFrame, ids: DataFrame) -> DataFrame:
    return prefilter_by_hash(
        texts, F.xxhash64("doc_id"), ids.select(F.xxhash64(ids[0]))
    )
