"""Vocabulary files and small tables for the text operators."""

from __future__ import annotations

import os

import pytest

# Made up for the tests: odd texts, and rows that repeat or lack values.
ODD_TEXTS = [None, "", " ", "a", "a  b\n\n c\t", "é日本 😀 d'accord", "x" * 5000, "<|endoftext|> </s> ▁", "one two three four five " * 400]


@pytest.fixture(scope="session")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def piece_model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Odd texts under ids from 0, one row given twice, and columns whose names operators use."""
    rows = [(i, t, i, "x") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, bucket long, score string")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.where("false")
