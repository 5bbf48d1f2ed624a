"""Fixtures for the corpus preparation tests."""

import os

import pytest
from tokenizers import Tokenizer

from tillworks.llm.queries import TOKENIZER_FILE
from tillworks.llm.tokenizing import TOKENIZER_DIR_ENV_VAR, Vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load(TOKENIZER_FILE)


@pytest.fixture(scope="session")
def encode():
    """Return a reference encoder that gets token ids directly from the tokenizer library."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], TOKENIZER_FILE)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
