"""Fixtures for the corpus operators."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, DOCUMENTS_SCHEMA


@pytest.fixture(scope="session")
def corpus_tables(sample_tables) -> str:
    """Return the data directory whose corpus is just large enough for model training."""
    return str(Path(sample_tables).with_name("sf0.01"))


@pytest.fixture
def documents(frame):
    """Build documents from (doc_id, text) pairs, with extra columns whose names collide with operator columns."""

    def create_documents(*rows: tuple) -> DataFrame:
        return frame(DOCUMENTS_SCHEMA, *rows).withColumns(
            {name: lit(name) for name in CONFLICTING_COLUMN_NAMES}
        )

    return create_documents


@pytest.fixture
def collected():
    """Collect a result, asserting that column names are unique and the extra ``documents`` columns are preserved."""

    def collect_and_validate(result_df: DataFrame) -> list:
        assert len({name.lower() for name in result_df.columns}) == len(
            result_df.columns
        )
        rows = result_df.collect()
        assert all(
            row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES
        )
        return rows

    return collect_and_validate
