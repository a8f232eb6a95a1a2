"""Rows that every operator on texts has to survive."""

from __future__ import annotations

import pytest
from odd_rows import ODD_TEXTS


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Texts made up for the tests, with an extra column whose name an operator might use."""
    rows = [(i, text, "en", "made up", i % 3) for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, position int")
