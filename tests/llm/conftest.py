import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import CONFLICTING_COLUMNS, DOCUMENTS_SCHEMA, edge_case_documents


@pytest.fixture(scope="session")
def with_clashing_columns():
    return lambda df: df.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS)
    )


@pytest.fixture(scope="session")
def odd_docs(frame, with_clashing_columns):
    return with_clashing_columns(frame(DOCUMENTS_SCHEMA, *edge_case_documents()))


@pytest.fixture(scope="session")
def no_docs(frame):
    return frame(DOCUMENTS_SCHEMA)


@pytest.fixture(scope="session")
def documents(frame):
    """Return a factory that builds a DataFrame from texts, with ``doc_id`` starting at 0."""
    return lambda texts: frame("doc_id long, text string", *enumerate(texts))
