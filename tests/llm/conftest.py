from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

from tallyhouse.frames import create_small_df
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def corpus(sample_archive: str) -> str:
    """Path to the sample corpus, which shares a folder with the sample archive."""
    return sample_archive


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    return with_conflicting_columns(
        create_small_df(spark, EDGE_CASE_DOCUMENTS, DOCUMENT_SCHEMA)
    )


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return create_small_df(spark, [], DOCUMENT_SCHEMA)
