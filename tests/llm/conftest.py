"""Shared fixtures for the corpus operator tests."""

from __future__ import annotations

import os

import pytest

from annals.llm.queries import TOKENIZER_FILE


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder that holds the tokenizer files")
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
