"""Salted joins for data skewed by a few hot keys, such as the seeds of a heavily duplicated text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_HOT_KEYS = 1 << 16
ROWS_PER_SALT = 1024


def find_hot_keys(key_counts: DataFrame, most: int = MAX_HOT_KEYS) -> DataFrame:
    """Return the keys whose ``count`` exceeds the salt bucket size, with the number of buckets needed as ``salts``.

    The bucket size is the larger of ``ROWS_PER_SALT`` and just over ``1 / most`` of all rows, so fewer than ``most``
    keys are hot.
    """
    total_rows = key_counts.agg(F.sum("count")).first()[0] or 0
    bucket_size = max(ROWS_PER_SALT, total_rows // most + 1)
    return (
        key_counts.filter(F.col("count") > bucket_size)
        .withColumn("salts", F.ceil(F.col("count") / bucket_size))
        .drop("count")
    )


def salted_join(
    df: DataFrame, lookup: DataFrame, key_counts: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup``, salting hot keys to distribute their rows across tasks.

    ``df`` should have distinct rows, and ``lookup`` should have few rows per key. Only the ``lookup`` rows for keys
    returned by ``find_hot_keys`` are replicated.

    ``key_counts`` has the join key columns and each key's ``count`` in ``df``. It is read twice, so it should be
    materialized. The counts only control salting: keys missing from it are still joined.
    """
    join_keys = key_counts.drop("count").columns
    hot_keys = F.broadcast(find_hot_keys(key_counts))
    num_salts = F.coalesce("salts", F.lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(hot_keys, join_keys, "left")
            .withColumn("salt", salt)
            .drop("salts")
        )

    salted = add_salt(df, F.pmod(F.xxhash64(*df.columns), num_salts))
    replicated_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted.join(replicated_lookup.hint("merge"), [*join_keys, "salt"], how).drop(
        "salt"
    )
