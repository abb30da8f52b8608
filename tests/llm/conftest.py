"""Fixtures for the corpus tests."""

import os
import random

import pytest


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
