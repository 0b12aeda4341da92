"""Shared helpers for document operators. Documents are rows with an integer ``doc_id`` and a ``text`` column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_DOC_ID = 2**63 - 1
_PREFILTER_WORDS = 1 << 20


def document_key() -> Column:
    """Build a composite key that distinguishes documents with null or duplicate IDs. Sorts by ID, nulls last."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID))
    return F.struct(doc_id.alias("id"), F.xxhash64("text").alias("digest"))


def select_document_columns(docs: DataFrame) -> DataFrame:
    """Select only ``doc_key``, ``doc_id`` and ``text`` to avoid column name collisions in downstream operators."""
    return docs.select(
        document_key().alias("doc_key"),
        F.col("doc_id").cast("long"),
        F.col("text").cast("string"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def split_words(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric words. Null input returns an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def prefilter_by_hash(
    df: DataFrame, row_hash: Column, lookup_hashes: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep rows whose 64-bit ``row_hash`` may be in the single-column ``lookup_hashes``, without shuffling ``df``.

    There are no false negatives, but false positives are possible, so an exact join must follow. ``left_anti``
    returns the rejected rows instead. The broadcast bitset has at most 2**20 words, regardless of the lookup size.
    """
    word_col = unique_column_name(df, "screen_word")
    bits_col = unique_column_name(df, "screen_bits")

    def word_index(value: Column) -> Column:
        return F.shiftright(value, 6).bitwiseAND(_PREFILTER_WORDS - 1)

    def bit_mask(value: Column) -> Column:
        return F.call_function(
            "shiftleft", F.lit(1).cast("long"), value.bitwiseAND(63).cast("int")
        )

    bitset = lookup_hashes.groupBy(word_index(lookup_hashes[0]).alias(word_col)).agg(
        F.bit_or(bit_mask(lookup_hashes[0])).alias(bits_col)
    )
    is_set = (word_index(row_hash) == F.col(word_col)) & (
        bit_mask(row_hash).bitwiseAND(F.col(bits_col)) != 0
    )
    return df.join(F.broadcast(bitset), is_set, how)


def attach(docs: DataFrame, results: DataFrame, name: str) -> DataFrame:
    """Left join ``results`` onto the documents as the struct column ``name``.

    ``results`` must have one row per ``doc_key``. It is read several times, so it should be materialized. Documents
    rejected by the hash prefilter are not shuffled.
    """
    structs = results.select(F.struct("*").alias(name))
    doc_hash = F.xxhash64(document_key())
    result_hashes = results.select(F.xxhash64("doc_key"))
    joined = prefilter_by_hash(docs, doc_hash, result_hashes).join(
        structs, document_key() == F.col(name)["doc_key"], "left"
    )
    return joined.union(
        prefilter_by_hash(docs, doc_hash, result_hashes, "left_anti").withColumn(
            name, F.lit(None)
        )
    )
