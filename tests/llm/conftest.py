import pytest


@pytest.fixture(scope="session")
def odd_texts(spark):
    """Small documents made up for the tests, with nulls, empty texts, copies and extra columns."""
    base = "the quick brown fox jumps over the lazy dog and runs far away from here today. "
    rows = [(1, base * 3, "x"), (2, base * 3, None), (3, None, "x"), (4, "", "x"), (5, "One two", "x"), (6, "one TWO", "x"),
            (7, "Ünï code  wörds\n\n\tand tabs. " * 4, "x"), (None, "no id here at all", "x"),
            (9, "word " * 5000, "x"), (10, " leading and trailing ", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, node string")
