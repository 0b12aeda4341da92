"""Queries that run the operators with production settings on a directory of ``<table>.parquet`` tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketmeter.llm.decontamination import flag_contamination
from bucketmeter.llm.neighbours import VectorIndex
from bucketmeter.llm.packing import pack_documents
from bucketmeter.llm.sharding import shard_documents
from bucketmeter.llm.simhash import find_near_duplicate_groups
from bucketmeter.llm.substrings import remove_repeated_passages
from bucketmeter.llm.token_files import write_token_files
from bucketmeter.llm.toxicity import SeverityModel, fit_severity_model, grade_documents
from bucketmeter.llm.url_filters import apply_url_rules
from bucketmeter.session import new_scratch_path

SEQUENCE_TOKENS = 1024
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3

URL_RULES_SQL = """
SELECT * FROM (VALUES
    ('allow', 'org', '/'),
    ('block', 'example.org', '/es/'),
    ('block', 'example.org', '/en/1'),
    ('allow', 'com', '/fr/'),
    ('block', 'com', '/de/')
) AS rules (verdict, host, path)
"""

# DuckDB reference implementation of ``url_verdicts`` that checks every rule against every URL.
URL_VERDICTS_SQL = f"""
WITH rules AS ({URL_RULES_SQL}),
urls AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                  'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``. The table may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def pack(
    docs: DataFrame, *passthrough_cols: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into byte-level token sequences. Each chunk includes ``ids_crc32`` and ``passthrough_cols``."""
    tokenizer = _tokenizer(tokenizer_dir, "byte_bpe_50k.json")
    checksum = F.crc32("token_ids").alias("ids_crc32")
    chunks = pack_documents(
        docs,
        tokenizer,
        end_id=2,
        capacity=SEQUENCE_TOKENS,
        carry=[checksum, *passthrough_cols],
    )
    return chunks.select(*chunks.drop(*passthrough_cols).columns, *passthrough_cols)


def severity_model(spark: SparkSession, data_dir: str) -> SeverityModel:
    """Fit a severity model on the documents that have a ``toxic`` label."""
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "toxic AS grade"
    )
    return fit_severity_model(read_table(spark, data_dir, "documents"), labels)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return every document chunk with its token checksum and its position in a training sequence."""
    return pack(read_table(spark, data_dir, "documents"), tokenizer_dir=tokenizer_dir)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 8
) -> DataFrame:
    """Balance shards by byte size and return each document's shard, slot and text checksum."""
    checksum = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    sharded = shard_documents(
        read_table(spark, data_dir, "documents"), num_shards, carry=[checksum]
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "document.text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the benchmark items it contains."""
    return flag_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and the matching URL rule."""
    return apply_url_rules(
        read_table(spark, data_dir, "pages"), spark.sql(URL_RULES_SQL)
    )


def token_file_contents(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, token count and checksum."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer = _tokenizer(tokenizer_dir, "word_bpe_49k.json")
    files = write_token_files(
        docs, path or new_scratch_path(spark, "tokens"), tokenizer, end_id=1
    )
    return files.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear in earlier documents and return each document's text with a removal report."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs, report_column="report").select(
        "doc_id", "text", "report.*"
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity and toxicity flag."""
    return grade_documents(
        read_table(spark, data_dir, "documents"), severity_model(spark, data_dir)
    )


def nearest_neighbours(
    spark: SparkSession, data_dir: str, query_stride: int = 20, top_k: int = 20
) -> DataFrame:
    """Search for the ``top_k`` inner-product neighbours of each embedding whose id is divisible by ``query_stride``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return VectorIndex(embeddings).search(
        embeddings.filter(F.col("vec_id") % query_stride == 0), top_k
    )


def _tokenizer(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
