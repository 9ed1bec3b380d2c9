import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))


@pytest.fixture
def documents(spark):
    """Rows of (id, text) as a table with the columns of documents and one more."""
    def make(rows):
        schema = "doc_id long, text string, lang string, source string, n_chars long, chunk string"
        return spark.createDataFrame([(i, t, "en", None, len(t or ""), "x") for i, t in rows], schema)
    return make
