"""Joins for skewed data, where a single join key may account for a large share of all rows.

A table is broadcast only if its measured size fits the session's broadcast threshold. Otherwise the join is
salted, and adaptive query execution splits any partition that is still too large. Salted joins use a
sort-merge hint, because Spark's size estimates do not account for the rows that ``explode`` adds.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NUM_SALTS = 32

_BYTES_PER_FIELD = 16


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Whether the size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?[0-9]+)([kmgtp]?)b?", threshold).groups()
    return size_bytes <= int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def estimate_max_bytes(df: DataFrame) -> int:
    """Estimate a flat DataFrame's maximum size from its row count and maximum column widths; 0 means no rows."""
    max_lengths = [
        f"coalesce(max(octet_length({name})), 0)"
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    row_width = " + ".join([*max_lengths, str(_BYTES_PER_FIELD * len(df.columns))])
    return df.selectExpr(f"count(*) * ({row_width})").first()[0]


def lookup_join(
    facts: DataFrame, table: DataFrame, table_bytes: int, on: Column, how: str
) -> DataFrame:
    """Join ``facts`` to a much smaller dimension table of at most ``table_bytes``. Column names must not overlap.

    Above the broadcast threshold the table is replicated ``NUM_SALTS`` times and shuffled, and the facts are salted
    by input partition ID. This spreads a hot key even if its rows are identical, and a retried task gets the same
    salt.
    """
    if fits_broadcast(facts.sparkSession, table_bytes):
        return facts.join(F.broadcast(table), on, how)
    salted = facts.withColumn("_salt", F.spark_partition_id() % NUM_SALTS)
    replicated = table.withColumn(
        "_copy", F.expr(f"explode(sequence(0, {NUM_SALTS - 1}))")
    )
    return salted.join(
        replicated.hint("merge"), on & F.expr("_salt = _copy"), how
    ).drop("_salt", "_copy")


def sparse_salted_join(
    df: DataFrame,
    table: DataFrame,
    join_keys: list[str],
    how: str = "inner",
    table_bytes: int | None = None,
) -> DataFrame:
    """Join ``df``, whose rows are distinct, to a table that has one row per join key and may be just as large.

    Each table row is replicated only for the salts that its key has in ``df``, so rare keys add no overhead.
    """
    if table_bytes is not None and fits_broadcast(df.sparkSession, table_bytes):
        return df.join(F.broadcast(table), join_keys, how)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*df.columns), F.lit(NUM_SALTS)))
    replicated = (
        salted.select(*join_keys, "_salt")
        .distinct()
        .join(table.hint("merge"), join_keys)
    )
    return salted.join(replicated.hint("merge"), [*join_keys, "_salt"], how).drop(
        "_salt"
    )
