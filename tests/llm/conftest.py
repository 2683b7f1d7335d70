import pytest


@pytest.fixture(scope="session")
def documents(spark, odd):
    return spark.read.parquet(f"{odd}/documents.parquet")


@pytest.fixture(scope="session")
def docs_of(spark):
    """A documents table of the given texts, with ids from 0 and a column that clashes with working names."""

    def make(texts, schema="doc_id bigint, text string, key string, spans string"):
        return spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)], schema).repartition(3)

    return make
