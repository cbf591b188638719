import os

import pytest

#: Made-up rows: null and empty fields, repeated rows and ids, copies, shared lines, odd characters.
ODD_ROWS = [
    (1, "The quick brown fox jumps over the lazy dog near the old river bank.", "en", "a"),
    (2, "The quick brown fox jumps over the lazy dog near the old river bank.", "en", "a"),
    (2, "The quick brown fox jumps over the lazy dog near the old river bank.", "en", "a"),
    (3, None, "en", "b"),
    (4, "", None, None),
    (5, " \n\t\n ", "de", "b"),
    (None, "An orphan text\nwith two lines", None, None),
    (6, "MIT License and Apache\nlicense; GNU General  Public License. mit-license", "en", "\U0001f600"),
    (7, "Released under the MIT License.\nShared LINE \nÉtude İstanbul \u212aelvin", "fr", "\uff5e"),
    (8, "shared line\n" * 3 + "tail \x1c\x85\xa0 x", "en", ""),
    (9, "word " * 30_000, "en", "a"),
    (9, "another text under a repeated id", "en", "b"),
    (10, "12345 67890 !!! ???", "en", "a"),
    (11, "<|endoftext|> don't \ue000 stop'll é e\u0301 \ue000a", "en", "c"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd rows with further columns whose names operators use themselves."""
    rows = [(*r, 7, "x", 1.5) for r in ODD_ROWS]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, size long, words string, score double").repartition(3)


@pytest.fixture(scope="session")
def small_docs(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
