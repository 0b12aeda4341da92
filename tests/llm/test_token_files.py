"""Test wavelet matrices against NumPy arrays, and token files with write/read round trips."""

import zlib

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from bucketmeter.llm import queries
from bucketmeter.llm.token_files import Shard, write_token_files
from bucketmeter.llm.wavelet import WaveletMatrix
from tests.comparing import collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, read_sample_rows


def expected_documents(records, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    start = 0
    for doc_id, text in sorted(
        records, key=lambda row: (row[0] is None, row[0], row[1] or "")
    ):
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        yield start, doc_id, len(token_ids), token_ids.tobytes()
        start += len(token_ids)


@pytest.mark.parametrize(
    ("length", "symbols"),
    [(1, 1), (511, 2), (512, 3), (513, 256), (5000, 257), (200_000, 10**5)],
)
def test_access_rank_and_select(length, symbols):
    tokens = (
        np.random.default_rng(length).integers(5, 5 + symbols, length).astype("<u4")
    )
    matrix = WaveletMatrix.build(tokens)
    assert (matrix.tokens() == tokens).all()
    assert (matrix.access(np.arange(length)) == tokens).all()
    for token in (tokens[0], tokens[-1], 0):
        assert (
            matrix.rank(token, np.arange(length + 1))
            == np.append(0, np.cumsum(tokens == token))
        ).all()
        assert (
            matrix.occurrences(token).tolist()
            == np.flatnonzero(tokens == token).tolist()
        )


def test_read_count_and_search_on_edge_case_rows(
    odd_docs, word_tokenizer, tmp_path, many_partitions
):
    token_files = write_token_files(
        odd_docs, str(tmp_path), word_tokenizer, end_id=1, shard_tokens=200
    )
    expected = list(expected_documents(EDGE_CASE_ROWS, word_tokenizer))
    assert (
        collect_rows(
            token_files.documents(), "start", "doc_id", "n_tokens", "token_ids"
        )
        == expected
    )

    corpus = np.frombuffer(b"".join(row[3] for row in expected), "<u4")
    positions = [0, 199, 200, 1000, len(corpus) - 1]
    token = int(corpus[5000])
    assert collect_rows(token_files.tokens_at([-1, *positions, len(corpus)])) == [
        (pos, corpus[pos]) for pos in positions
    ]
    assert dict(collect_rows(token_files.counts([token, 1, 10**6]))) == {
        token: (corpus == token).sum(),
        1: len(EDGE_CASE_ROWS),
        10**6: 0,
    }
    assert collect_rows(token_files.occurrences(1)) == [
        (start + n - 1, doc_id, n - 1) for start, doc_id, n, _ in expected
    ]

    serialized_shards = [
        path.read_bytes()
        for path in tmp_path.glob("shards/part-*")
        if path.stat().st_size
    ]
    assert len(serialized_shards) > 3
    assert sum(
        Shard.from_bytes(shard_bytes).matrix.length for shard_bytes in serialized_shards
    ) == len(corpus)
    assert sum(map(len, serialized_shards)) < 1.5 * len(corpus)
    # Simulate a corrupt shard by zeroing its trailing bytes.
    with pytest.raises(zstandard.ZstdError):
        Shard.from_bytes(serialized_shards[0][:-9] + bytes(9))


def test_empty_input_writes_empty_corpus(no_docs, word_tokenizer, tmp_path):
    assert (
        collect_rows(
            write_token_files(
                no_docs, str(tmp_path), word_tokenizer, end_id=1
            ).documents()
        )
        == []
    )


def test_sample_corpus_matches_reference(spark, sample_dir, word_tokenizer):
    expected = expected_documents(
        read_sample_rows(sample_dir, "documents", "doc_id", "text"), word_tokenizer
    )
    expected_checksums = [
        (doc_id, start, length, zlib.crc32(token_ids))
        for start, doc_id, length, token_ids in expected
    ]
    assert (
        collect_rows(queries.token_file_contents(spark, sample_dir))
        == expected_checksums
    )
