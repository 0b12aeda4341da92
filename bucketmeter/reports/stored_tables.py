"""Partition statistics for stored tables, used to validate loads and compactions."""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bucketmeter.functions.quantities import to_decimal
from bucketmeter.sinks.versioned import VersionedTable


def summarize_partitions(
    table: VersionedTable, id_column: str, amount_column: str, arrival_column: str
) -> DataFrame:
    """Return the row count, distinct ID count, total amount, latest arrival and file count per date partition."""
    file_counts = {day: len(table.files(day)) for day in table.partitions}
    file_count_map = F.from_json(F.lit(json.dumps(file_counts)), "map<string, long>")
    return (
        table.read()
        .groupBy(table.partition.cast("date").alias("partition_date"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(id_column).alias("distinct_ids"),
            F.zeroifnull(F.sum(to_decimal(amount_column)))
            .cast("double")
            .alias("amount"),
            F.max(arrival_column).alias("last_arrival"),
        )
        .withColumn("n_files", file_count_map[F.expr("string(partition_date)")])
    )
