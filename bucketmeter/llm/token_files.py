"""Store a tokenized corpus as binary shard files that support direct reads, counts and searches.

``<path>/shards`` holds one file per shard, and ``<path>/manifest`` is a Parquet table of shard start positions.
Each file contains:

* the eight magic bytes ``WAVELET1``;
* five big-endian 64-bit integers: shard number, token count, document count, distinct token count and body size;
* the body, one checksummed Zstandard frame of little-endian arrays: the document ids and bounds, the rank
  directory, bit-planes and alphabet of the token wavelet matrix, and a null mask for the document ids;
* a trailing newline.

Shards are written with Spark's text sink, which passes bytes through unchanged. This supports any file system that
Spark does, and failed or retried tasks leave no orphan files. It is also why the file names end in ``.txt``.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketmeter.llm.documents import select_document_columns
from bucketmeter.llm.ordering import range_index, with_exclusive_prefix_sum
from bucketmeter.llm.tasks import Batches, to_binary_array, map_batches, slice_batches
from bucketmeter.llm.tokens import (
    TOKEN_DTYPE,
    Encoder,
    encoder_for,
    broadcast_tokenizer,
)
from bucketmeter.llm.wavelet import BLOCK_WORDS, WORD_DTYPE, WaveletMatrix
from bucketmeter.session import materialize

SHARD_TOKENS = 1 << 20

_MAGIC = b"WAVELET1"
_HEADER = struct.Struct(">8s5q")
_LONG_DTYPE = np.dtype("<i8")


@dataclass(frozen=True)
class Shard:
    """The contents of one shard file. Document ``i`` spans the token range ``[bounds[i], bounds[i + 1])``."""

    number: int
    doc_ids: pa.Array
    bounds: np.ndarray
    matrix: WaveletMatrix

    def to_bytes(self) -> bytes:
        """Serialize the shard, excluding the trailing newline."""
        matrix, ids = self.matrix, self.doc_ids
        long_arrays = [
            array.astype(_LONG_DTYPE)
            for array in (ids.fill_null(0).to_numpy(), self.bounds, matrix.ones)
        ]
        arrays = [
            *long_arrays,
            matrix.planes,
            matrix.alphabet,
            ids.is_null().to_numpy(zero_copy_only=False),
        ]
        body = zstandard.ZstdCompressor(1, write_checksum=True).compress(
            b"".join(map(np.ndarray.tobytes, arrays))
        )
        return (
            _HEADER.pack(
                _MAGIC,
                self.number,
                matrix.length,
                len(ids),
                len(matrix.alphabet),
                len(body),
            )
            + body
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> Shard:
        """Deserialize a shard. Raises an error if the content is in another format, truncated or corrupt."""
        if not content.startswith(_MAGIC):
            raise ValueError("not a token shard")
        _, shard_number, n_tokens, n_documents, n_symbols, body_size = (
            _HEADER.unpack_from(content)
        )
        body = pa.BufferReader(
            zstandard.decompress(content[_HEADER.size : _HEADER.size + body_size])
        )

        def read_array(dtype: np.dtype, *shape: int) -> np.ndarray:
            return np.frombuffer(
                body.read_buffer(dtype.itemsize * np.prod(shape)), dtype
            ).reshape(shape)

        n_levels, n_blocks = WaveletMatrix.shape(n_tokens, n_symbols)
        ids = read_array(_LONG_DTYPE, n_documents)
        bounds = read_array(_LONG_DTYPE, n_documents + 1)
        ones = read_array(_LONG_DTYPE, n_levels, n_blocks + 1)
        planes = read_array(WORD_DTYPE, n_levels, n_blocks, BLOCK_WORDS)
        alphabet = read_array(TOKEN_DTYPE, n_symbols)
        doc_ids = pa.array(ids, mask=read_array(np.dtype(bool), n_documents))
        return cls(
            shard_number,
            doc_ids,
            bounds,
            WaveletMatrix(n_tokens, alphabet, planes, ones),
        )


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenFiles:
    """Tokenize all documents and write them to the new directory ``path``, ordered by ``doc_id``.

    A shard is closed once it reaches ``shard_tokens`` tokens. Documents are never split across shards.

    Every row is written, including duplicates, and ends with ``end_id``; null or empty text produces only that
    token. Null ids sort last, and ties are broken by text. Empty input produces a corpus with no shards. Extra
    columns are ignored.
    """
    spark = docs.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)

    def encode_shards(batches: Batches) -> Batches:
        groups = _group_tokens_by_shard(
            batches, encoder_for(tokenizer.value), end_id, shard_tokens
        )
        for shard_number, group in enumerate(
            groups, start=TaskContext.get().partitionId() << 32
        ):
            doc_ids, tokens, lengths = zip(*group)
            bounds = np.append(0, np.cumsum(np.concatenate(lengths)))
            shard = Shard(
                shard_number,
                pa.concat_arrays(doc_ids),
                bounds,
                WaveletMatrix.build(np.concatenate(tokens)),
            )
            yield pa.record_batch({"content": [shard.to_bytes()]})

    sort_key = F.asc_nulls_last("doc_id")
    sorted_docs = (
        select_document_columns(docs)
        .drop("doc_key")
        .repartitionByRange(sort_key)
        .sortWithinPartitions(sort_key, "text")
    )
    serialized_shards = map_batches(
        sorted_docs, encode_shards, "content binary"
    ).select(F.col("content").cast("string"))
    serialized_shards.write.options(maxRecordsPerFile=1, compression="none").text(
        f"{path}/shards"
    )

    fields = [
        _header_field(index).alias(name)
        for index, name in enumerate(["shard", "n_tokens", "n_documents"])
    ]
    headers = materialize(_read_shard_files(spark, path).select("file", *fields))
    manifest = with_exclusive_prefix_sum(
        headers, "start", F.col("n_tokens"), order=["shard"]
    )
    manifest.hint("rebalance").write.parquet(f"{path}/manifest")
    return TokenFiles(spark, path)


@dataclass(frozen=True)
class TokenFiles:
    """Reader for a corpus written by ``write_token_files``. Positions are token offsets from the corpus start."""

    spark: SparkSession
    path: str

    def manifest(self) -> DataFrame:
        """Return each shard's ``file``, ``shard`` number, ``n_tokens``, ``n_documents`` and ``start``."""
        return self.spark.read.parquet(f"{self.path}/manifest")

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``."""

        def decode_documents(shard: Shard, start: int) -> list:
            token_ids = to_binary_array(shard.matrix.tokens(), shard.bounds)
            return [
                shard.doc_ids,
                start + shard.bounds[:-1],
                np.diff(shard.bounds),
                token_ids,
            ]

        return self._ask(
            decode_documents,
            doc_id="long",
            start="long",
            n_tokens="long",
            token_ids="binary",
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return the ``token_id`` at each distinct in-range ``position``, reading only the shards needed."""
        unique_positions = np.unique(np.array(positions, np.int64))
        start_index, end_index = (
            range_index(F.expr(bound), unique_positions.tolist())
            for bound in ("start - 1", "start + n_tokens - 1")
        )
        file_names = [
            row.file
            for row in self.manifest().filter(start_index < end_index).collect()
        ]

        def lookup_tokens(shard: Shard, start: int) -> list:
            shard_positions = unique_positions[
                slice(
                    *np.searchsorted(
                        unique_positions, [start, start + shard.matrix.length]
                    )
                )
            ]
            return [
                shard_positions,
                shard.matrix.access(shard_positions - start).astype(np.int64),
            ]

        return self._ask(lookup_tokens, file_names, position="long", token_id="long")

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return the number of ``occurrences`` of each distinct requested ``token_id``."""
        unique_ids = np.unique(np.array(token_ids, np.int64))

        def count_tokens(shard: Shard, _: int) -> list:
            return [
                unique_ids,
                np.array(
                    [
                        shard.matrix.rank(token, shard.bounds[-1:])[0]
                        for token in unique_ids
                    ],
                    np.int64,
                ),
            ]

        shard_counts = self._ask(count_tokens, token_id="long", occurrences="long")
        return shard_counts.groupBy("token_id").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Return every ``position`` of a token, with the ``doc_id`` and the ``offset`` within that document."""

        def find_occurrences(shard: Shard, start: int) -> list:
            positions = shard.matrix.occurrences(token_id)
            doc_indices = np.searchsorted(shard.bounds, positions, side="right") - 1
            return [
                start + positions,
                shard.doc_ids.take(doc_indices),
                positions - shard.bounds[doc_indices],
            ]

        return self._ask(
            find_occurrences, position="long", doc_id="long", offset="long"
        )

    def _ask(
        self,
        query_fn: Callable[[Shard, int], list],
        file_names: list[str] | None = None,
        **column_types: str,
    ) -> DataFrame:
        def query_shards(batches: Batches) -> Batches:
            for batch in batches:
                for content, start in zip(batch["content"], batch["start"]):
                    yield pa.record_batch(
                        query_fn(Shard.from_bytes(content.as_py()), start.as_py()),
                        list(column_types),
                    )

        files = _read_shard_files(self.spark, self.path).filter(
            F.lit(True) if file_names is None else F.col("file").isin(file_names)
        )
        shards = files.join(self.manifest(), "file").select("content", "start")
        return map_batches(
            shards,
            query_shards,
            ", ".join(
                f"{name} {data_type}" for name, data_type in column_types.items()
            ),
        )


def _group_tokens_by_shard(
    batches: Batches, encoder: Encoder, end_id: int, shard_tokens: int
) -> Iterator[list[tuple]]:
    """Tokenize the batches and yield one list of ``(doc_ids, tokens, lengths)`` chunks per shard."""
    group, n_tokens = [], 0
    for batch in slice_batches(batches, "text"):
        tokens, bounds = encoder.encode(batch["text"], end_id)
        start = 0
        while start < len(batch):
            end = min(
                len(batch),
                max(
                    start + 1,
                    np.searchsorted(bounds, bounds[start] + shard_tokens - n_tokens),
                ),
            )
            lengths = np.diff(bounds[start : end + 1])
            group.append(
                (
                    batch["doc_id"][start:end],
                    tokens[bounds[start] : bounds[end]],
                    lengths,
                )
            )
            start, n_tokens = end, n_tokens + lengths.sum()
            if n_tokens >= shard_tokens:
                yield group
                group, n_tokens = [], 0
    if group:
        yield group


def _read_shard_files(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .load(f"{path}/shards")
        .selectExpr("_metadata.file_name AS file", "content")
    )


def _header_field(index: int) -> Column:
    return F.conv(
        F.hex(F.substring("content", len(_MAGIC) + 8 * index + 1, 8)), 16, 10
    ).cast("long")
