import os

import pytest


@pytest.fixture(scope="session")
def vocabularies() -> str:
    """Folder of the public tokenizer files."""
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents made up for the tests: nulls, blanks, repeated rows, a very long text and an extra clashing column."""
    rows = [(1, "The cat sat on the mat, and the dog sat by the door.", "en", 9), (2, None, "en", 9), (3, "", None, 9),
            (4, " \n\t ", None, 9), (5, "12 34 !?", None, 9), (6, "Der Hund und die Katze schlafen nicht.", "de", 9),
            (6, "Der Hund und die Katze schlafen nicht.", "de", 9), (7, "Élan d’été \U0001f600 <|endoftext|> fin", "fr", 9),
            (8, "word " * 60_000, "en", 9), (9, "x" * 200_000, None, 9), (10, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score long")
