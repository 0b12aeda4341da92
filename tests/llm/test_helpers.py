"""Tests for prefix sums, hash prefilters, connected components and tokenization."""

import random
import tracemalloc
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bucketmeter.llm.components import label_components
from bucketmeter.llm.documents import prefilter_by_hash
from bucketmeter.llm.ordering import with_exclusive_prefix_sum
from bucketmeter.llm.tokens import Encoder, encoder_for
from tests.comparing import collect_rows
from tests.llm.corpus import make_df

FRAGMENTS = [
    *"aZé .,\n\t'1\u00a0\u0301\u2003İΣ東",
    "  ",
    "'s",
    " word",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=20
).map("".join)


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), 7)
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


def test_prefix_sum_matches_window_sum_on_skewed_groups(spark, many_partitions):
    df = spark.range(3000).selectExpr(
        "nullif(id div 3, 5) AS key", "id", "least(id % 9, 2) AS block", "id % 7 AS n"
    )
    window = Window.partitionBy("block").orderBy("key", "id")
    expected = df.withColumn("before", F.sum("n").over(window) - F.col("n"))
    actual = with_exclusive_prefix_sum(
        df, "before", F.col("n"), order=["key", "id"], within=["block"]
    )
    assert collect_rows(actual, "id", "before") == collect_rows(
        expected, "id", "before"
    )


def test_prefilter_has_no_false_negatives_and_semi_and_anti_joins_are_complementary(
    spark,
):
    df = spark.range(5000)
    hashes_df = spark.range(0, 5000, 10).select(F.xxhash64("id"))
    matched, unmatched = (
        set(collect_rows(prefilter_by_hash(df, F.xxhash64("id"), hashes_df, how)))
        for how in ("left_semi", "left_anti")
    )
    assert matched >= {(row_id,) for row_id in range(0, 5000, 10)}
    assert (
        len(matched) < 510
        and len(matched) + len(unmatched) == len(matched | unmatched) == 5000
    )


def test_labels_path_star_and_pair_components_split_across_tasks(spark):
    path = random.Random(1).sample(range(-(2**62), 2**62, 2), 150)
    components = [
        path,
        list(range(1, 120)),
        *([node, -node] for node in range(200, 220)),
    ]
    edges = [
        *zip(path, path[1:]),
        *((1, leaf) for leaf in components[1]),
        *map(tuple, components[2:]),
    ]
    labelled_df = label_components(
        make_df(spark, edges, "a long, b long"), edges_per_task=60
    )
    components_df = labelled_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert collect_rows(components_df, "nodes") == sorted(
        (sorted(component),) for component in components
    )


@pytest.mark.parametrize("kind", ["byte_tokenizer", "word_tokenizer"])
def test_per_word_encoding_matches_full_text_encoding(request, kind):
    path = request.getfixturevalue(kind)
    encoder = encoder_for(Path(path).read_text())
    tokenizer = Tokenizer.from_file(path)
    assert encoder.cuts_words

    def assert_ids_match(texts):
        expected = [
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
            for text in texts
        ]
        assert encode_texts(encoder, texts) == expected

    assert_ids_match(
        [f"{char} {char} a{char} {char * 2}b" for char in map(chr, range(0x600))]
    )
    settings(max_examples=400, deadline=None, database=None)(
        given(st.lists(st.none() | TEXTS, max_size=5))(assert_ids_match)
    )()


def test_word_cache_has_low_memory_overhead(byte_tokenizer):
    encoder = Encoder(Path(byte_tokenizer).read_text())
    num_words = 20_000
    text = " ".join(f"w{i}" for i in range(num_words))
    arrow_bytes_before = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        encoder.encode(pa.array([text]), 7)
        retained_bytes = (
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - arrow_bytes_before
        )
    finally:
        tracemalloc.stop()
    assert retained_bytes < 50 * num_words
    partly_cached_text = f"new {text} words"
    expected = (
        Tokenizer.from_file(byte_tokenizer)
        .encode(partly_cached_text, add_special_tokens=False)
        .ids
    )
    assert encode_texts(encoder, [partly_cached_text]) == [[*expected, 7]]


def test_falls_back_to_full_text_encoding_when_tokens_span_words(byte_tokenizer):
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    tokenizer.add_tokens(["ice cream"])
    encoder = Encoder(tokenizer.to_str())
    assert not encoder.cuts_words
    assert encode_texts(encoder, ["some ice cream", None]) == [
        [*tokenizer.encode("some ice cream").ids, 7],
        [7],
    ]
