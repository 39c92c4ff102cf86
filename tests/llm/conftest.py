"""Python workers of the test session import the package from this checkout."""

import os
from pathlib import Path

import pytest

ROOT = str(Path(__file__).resolve().parents[2])
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))


@pytest.fixture(scope="session")
def documents(spark):
    """A table of documents from (doc_id, text) pairs, with a column named like an operator's own."""
    return lambda rows: spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, score string")


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]
