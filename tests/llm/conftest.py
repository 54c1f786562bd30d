import pytest


@pytest.fixture(scope="session")
def docs_of(spark):
    """A documents table from (doc_id, text) or (doc_id, text, source) rows, with columns that operators also use as names."""

    def make(rows):
        rows = [(*r, None)[:3] for r in rows]
        df = spark.createDataFrame(rows, "doc_id long, text string, source string")
        return df.selectExpr("doc_id", "text", "source", "'x' as lang", "1 as score", "'y' as fingerprint", "2 as size", "3 as component_id", "4 as keep")

    return make
