"""Fixtures for the text operator tests."""

import os

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def stored_texts(data_folder):
    """Return the test dataset's documents as (doc_id, text) pairs."""
    table = pq.read_table(os.path.join(data_folder, "documents.parquet"))
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def tokenizer_folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder that holds the tokenizer files")
    return os.environ["TOKENIZER_DIR"]
