import os

import pytest


@pytest.fixture(scope="session")
def byte_bpe():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def piece_bpe():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


# Made up: odd texts for every operator, with a repeated row, clashing extra columns and a null id's text.
ODD = [None, "", " \n\t", "!!!", "word", "<|endoftext|> a</turn> ### \\n", "é 日本  x " * 40, "long " * 30_000, "same text twice", "same text twice"]


@pytest.fixture(scope="session")
def odd_documents(spark):
    rows = [(i, text, None if i % 3 == 0 else "en", 0.5, "kept") for i, text in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[-1]], "doc_id long, text string, lang string, score double, set_id string")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
