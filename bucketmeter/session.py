"""Spark session helpers and shared storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def build_session(name: str = "bucketmeter", **conf: str) -> SparkSession:
    """Return the active session or create one. The master and cluster size are left to ``spark-submit``."""
    defaults = {"spark.ui.enabled": "false", "spark.sql.session.timeZone": "UTC"}
    active_session = SparkSession.getActiveSession()
    return (
        active_session
        or SparkSession.builder.appName(name).config(map=defaults | conf).getOrCreate()
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which outlives any executor.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="bucketmeter-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so they can be reused even after executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back. Use instead of ``materialize`` in iterative algorithms.

    A checkpoint retains the size estimate of its source plan. Joins multiply estimates, so in a loop their
    digit count grows exponentially until planning stalls. Reading from Parquet resets the estimate to the actual size.
    """
    path = new_scratch_path(rows.sparkSession, "pass")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Persist ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


def run_concurrently[T](spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently to use idle cluster capacity, and return their results in order.

    Waits for all steps to finish, then raises any errors as an ``ExceptionGroup``.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    errors = [error for future in futures if (error := future.exception())]
    if errors:
        raise ExceptionGroup(f"{len(errors)} of {len(steps)} steps failed", errors)
    return [future.result() for future in futures]


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema that the optimizer can prune from joins and unions."""
    columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.sql(f"SELECT {', '.join(columns)} WHERE false")
