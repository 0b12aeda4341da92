"""Synthetic test documents built from random, meaningless words."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CONFLICTING_COLUMN_NAMES = (
    "block digest doc_key finding fingerprint grade host kept length n.m path position rank report rule score "
    "screen_word seed shard size state token units vector verdict words"
).split()


def generate_text(num_words: int, seed: object) -> str:
    """Generate ``num_words`` random words. Each seed gives a different, reproducible text."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopé", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def replace_words(text: str, replacements: dict[int, str]) -> str:
    """Replace the word at each given position with zero or more words."""
    return " ".join(
        filter(None, (replacements.get(i, word) for i, word in enumerate(text.split())))
    )


def make_df(spark: SparkSession, records: Iterable[tuple], schema: str) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema string."""
    pa_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(pa_schema.names, row)) for row in records], pa_schema
        )
    )


def documents(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` pairs."""
    return make_df(spark, records, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with those the operators create. Each holds its own name as a literal."""
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table without Spark."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "one"),
    (5, generate_text(70, "repeated row")),
    (5, generate_text(70, "repeated row")),
    (6, generate_text(70, "one text of an id")),
    (6, generate_text(70, "another text of that id")),
    (None, generate_text(70, "no id")),
    (None, None),
    (-7, "Ünïcode 東京 🙂 \x00 text"),
    (2**63 - 1, generate_text(70_000, "very long")),
]
