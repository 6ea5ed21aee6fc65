import pytest


@pytest.fixture
def make_docs(spark):
    """Documents from texts, or from (doc_id, text) rows, with all columns."""
    def make(rows):
        rows = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
        return spark.createDataFrame(
            [(i, t, "en", "s", None if t is None else len(t)) for i, t in rows],
            "doc_id long, text string, lang string, source string, n_chars long").repartition(3)
    return make
