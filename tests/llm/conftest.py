import pytest


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with nulls, blank, repeated and very long texts, and columns named like those that operators add."""
    long_text = " ".join(f"word{i % 977}x{i}" for i in range(30_000))
    rows = [
        (1, "the cat sat on the mat and looked at the dog for a while", "en", "a", 0),
        (2, "the cat sat on the mat and looked at the dog for a while", "en", "a", 1),
        (3, None, None, None, None), (4, "", "en", "b", 2), (5, " \t\n ", "en", "b", 3), (6, long_text, "en", "a", 4),
        (7, "der hund und die katze sind nicht in dem haus\nder hund schläft 🙂", "de", None, 5), (8, "123 456 !!", None, "b", 6),
        (9, "x" * 50_000, "en", "c", 7), (1, "the cat sat on the mat and looked at the dog for a while", "en", "a", 0),
        (None, "eine zeile ohne nummer und ohne sinn", "de", "a", 9),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_tokens long")
