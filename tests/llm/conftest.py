"""Fixtures for the training-data operators."""

import os

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    """Return the path to a byte-level tokenizer that preserves case and whitespace."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    """Return the path to a tokenizer that normalizes its input and uses end-of-word markers."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    """Build a DataFrame of ``EDGE_CASE_ROWS`` with extra columns whose names collide with the operators' own."""
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    """Build an empty documents DataFrame."""
    return documents(spark, [])
