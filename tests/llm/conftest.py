"""Shared fixtures for the corpus operator tests."""

import os

import pytest
from tokenizers import Tokenizer

from tillcast.llm.queries import TOKENIZER_FILE
from tillcast.llm.tokens import TokenizerFile


@pytest.fixture(scope="session")
def tokenizer():
    return TokenizerFile.load(TOKENIZER_FILE)


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that computes reference token ids directly with the ``tokenizers`` library."""
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture
def tiny_batches(configure):
    """Force groups to span Arrow batches and partitions, as they do on large inputs."""
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
