"""Fixtures for the corpus tests."""

import os

import hypothesis
import pytest
from tokenizers import Tokenizer

from cellweek.llm.tokenizer import DEFAULT_VOCABULARY, load_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import CLUSTER_LIKE_SETTINGS, settings

# Disable the deadline because Spark's background work can make individual examples arbitrarily slow.
hypothesis.settings.register_profile(
    "beside_spark", deadline=None, database=None, suppress_health_check=["too_slow"]
)
hypothesis.settings.load_profile("beside_spark")


@pytest.fixture
def like_a_cluster(spark):
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        yield


@pytest.fixture
def awkward(spark, like_a_cluster):
    """Return edge-case documents: nulls, empty and very long texts, duplicate rows and ids, conflicting columns."""
    return with_conflicting_columns(create_documents_df(spark, EDGE_CASE_DOCUMENTS))


@pytest.fixture
def empty(spark):
    return create_documents_df(spark, [])


@pytest.fixture(scope="session")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="session")
def ids_of():
    """Return a function that encodes text to reference token ids using the ``tokenizers`` library directly."""
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
