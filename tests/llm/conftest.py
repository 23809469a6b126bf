"""Tokenizer and corpus fixtures for the LLM tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
import tokenizers

from milepost.llm.bpe.codec import load_tokenizer
from milepost.llm.bpe.vocabulary import DEFAULT_FILE


@pytest.fixture(scope="session")
def tokenizer_folder() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name a folder of tokenizers")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def tokenizer(tokenizer_folder):
    return load_tokenizer(str(tokenizer_folder / DEFAULT_FILE))


@pytest.fixture(scope="session")
def library_tokenizer(tokenizer_folder):
    return tokenizers.Tokenizer.from_file(str(tokenizer_folder / DEFAULT_FILE))


@pytest.fixture(scope="session")
def library_ids(library_tokenizer):
    return lambda text: library_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="session")
def corpus(test_data) -> str:
    return str(test_data / "sf0.01")
