"""Helpers for running this package's NumPy and Arrow code inside Spark tasks."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bucketmeter.filesystem import HadoopPath
from bucketmeter.session import get_checkpoint_dir

Batches = Iterable[pa.RecordBatch]

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SLICE_BYTES = 2 << 20
_ROWS_PER_SLICE = 512
_contexts_with_package: weakref.WeakSet = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Ship the package to the executors once per SparkContext, so it does not need to be installed on them."""
    context = spark.sparkContext
    if context in _contexts_with_package or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    checkpoint_dir = HadoopPath(spark, get_checkpoint_dir(spark))
    zip_name = f"{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip"
    checkpoint_dir.write_bytes(zip_name, zip_buffer.getvalue())
    context.addPyFile(f"{checkpoint_dir.qualified()}/{zip_name}")
    _contexts_with_package.add(context)


def map_batches(
    df: DataFrame, batch_fn: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` with a function defined in this package.

    Several copies of each batch are held off-heap, so this sets a byte limit per batch unless the session already
    has one. Python workers are reused across tasks, so unused memory is released to the OS after ``batch_fn`` ends.
    """

    def apply_and_release_memory(batches: Batches) -> Batches:
        yield from batch_fn(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    spark = df.sparkSession
    ship_package(spark)
    spark.conf.set(
        _BATCH_BYTES_SETTING,
        spark.conf.get(_BATCH_BYTES_SETTING, str(2 * _SLICE_BYTES)),
    )
    return df.mapInArrow(apply_and_release_memory, schema)


def map_rows(
    df: DataFrame, row_fn: Callable[..., dict], input_cols: Sequence[str], schema: str
) -> DataFrame:
    """Apply ``row_fn`` to each row, replacing ``input_cols`` with the columns in ``schema``.

    ``row_fn`` receives strings as UTF-8 ``bytes`` (empty for null) and integer lists as NumPy arrays. It returns a
    dict keyed by output column name.
    """
    result_schema = StructType.fromDDL(schema)
    passthrough_schema = df.drop(*input_cols).schema
    arrow_schema = to_arrow_schema(result_schema)

    def process_batches(batches: Batches) -> Batches:
        for batch in batches:
            for offset in range(0, len(batch), _ROWS_PER_SLICE):
                chunk = batch.slice(offset, _ROWS_PER_SLICE)
                results = list(
                    map(row_fn, *(_iter_values(chunk[name]) for name in input_cols))
                )
                columns = [
                    *chunk.select(passthrough_schema.names).columns,
                    *pa.RecordBatch.from_pylist(results, arrow_schema).columns,
                ]
                yield pa.record_batch(
                    columns, passthrough_schema.names + result_schema.names
                )

    return map_batches(
        df, process_batches, StructType([*passthrough_schema, *result_schema])
    )


def slice_batches(batches: Batches, column: str) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about 2 MB of ``column`` data each. Individual values are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for _, chunk in split_batch_by_key(batch, np.cumsum(sizes) // _SLICE_BYTES):
            yield chunk


def split_batch_by_key(
    batch: pa.RecordBatch, keys: np.ndarray
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield each distinct key with its slice of the batch. ``keys`` must be sorted and have one entry per row."""
    for key, start, count in zip(
        *np.unique(keys, return_index=True, return_counts=True)
    ):
        yield key, batch.slice(start, count)


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of ``values`` between consecutive ``bounds``."""
    offsets = pa.array(bounds * values.itemsize).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets.buffers()[1], pa.py_buffer(values)]
    )


def from_binary_array(
    array: pa.Array, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``values`` and ``bounds`` of a string or binary array with no nulls. Inverts ``to_binary_array``."""
    array = array.cast(pa.large_binary())
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def _iter_values(column: pa.Array) -> Iterable:
    if column.type in (pa.string(), pa.large_string()):
        return (
            column.fill_null("").cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        )
    if pa.types.is_list(column.type) and pa.types.is_integer(column.type.value_type):
        return column.to_numpy(zero_copy_only=False)
    return (value.as_py() for value in column)
