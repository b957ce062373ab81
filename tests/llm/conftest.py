"""Reference tokenizer fixtures for the corpus tests."""

import os
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from kinfold.llm.jobs import SENTENCEPIECE_MODEL


@pytest.fixture(scope="session")
def model_path():
    return Path(os.environ["TOKENIZER_DIR"], SENTENCEPIECE_MODEL)


@pytest.fixture(scope="session")
def library(model_path):
    return SentencePieceProcessor(model_file=str(model_path))
