"""Convert raw documents to packed training sequences: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``.

``sf_dir`` contains the Parquet tables ``documents``, ``labels`` and ``benchmark``. Every stage except the last
preserves its input columns, regardless of their names, and returns an empty DataFrame for empty input.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketmeter.llm import queries
from bucketmeter.llm.decontamination import drop_contaminated
from bucketmeter.llm.documents import unique_column_name
from bucketmeter.llm.simhash import drop_near_duplicates
from bucketmeter.llm.substrings import remove_repeated_passages
from bucketmeter.llm.toxicity import drop_toxic
from bucketmeter.session import build_session, materialize_as_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled data. Null and empty texts are kept."""
    return drop_toxic(docs, queries.severity_model(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping one copy of each cluster's first document. Texts with no words are one cluster."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents left blank as a result.

    ``n_chars`` is recomputed for shortened texts. Other rows pass through unchanged, even without a text or ID.
    """
    report_column = unique_column_name(docs, "report")
    deduplicated_docs = remove_repeated_passages(docs, report_column=report_column)
    is_shortened = F.col(report_column)["removed_words"] > 0
    if "n_chars" in docs.columns:
        deduplicated_docs = deduplicated_docs.withColumn(
            "n_chars",
            F.when(is_shortened, F.length("text")).otherwise(F.col("n_chars")),
        )
    # The generator blocks predicate pushdown, so the filter does not recompute the new text.
    inlined_docs = deduplicated_docs.select(F.inline(F.array(F.struct("*"))))
    return inlined_docs.filter(~is_shortened | F.col("text").rlike(r"\S")).drop(
        report_column
    )


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of each input row, with ``token_ids`` and sequence position. Null text counts as empty."""
    return queries.pack(docs, "token_ids")


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_near_dedup", without_near_duplicates),
    ("substring_dedup", without_repeated_passages),
    ("benchmark_decontamination", without_benchmark_items),
    ("best_fit_packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    data_dir, output = sys.argv[1:]
    run(build_session("corpus-pipeline"), data_dir).write.parquet(output)
