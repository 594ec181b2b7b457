import pytest
from pyspark.sql import functions as F

PASSAGE = "the quick brown fox jumps over the lazy dog while seven wise owls watch from an old oak tree near the quiet river bank "
# Texts made up for the tests: nulls, blanks, copies, near copies, repeated lines, one very long text.
TEXTS = [
    (1, PASSAGE * 2, "a"), (2, "short", "a"), (3, None, "b"), (4, "", None), (5, " \n\t ", "b"),
    (6, "intro words first " + PASSAGE + "and some other ending that nobody else has at all", "b"),
    (7, "Ünïcode ß ñ 漢字 don't  STOP\nline\nline\n" + PASSAGE[:90], "a"), (8, PASSAGE * 2, "c"), (8, PASSAGE * 2, "c"),
    (9, " ".join(f"w{i * i % 9973}" for i in range(30_000)), "c"), (10, "same words again " * 10, None),
    (None, "a text without an id", "a"), (None, None, None), (11, "$$$ <|endoftext|> |", "b"), (11, "another text with the id 11", "b"),
]
CLASHING = ["row", "size", "copies", "rank", "kept", "_id", "_row", "document", "component", "bits", "shard", "slot", "rest", "n_words", "tie"]


@pytest.fixture(scope="session")
def corpus(spark):
    """Odd documents, with more columns whose names operators might use themselves."""
    rows = spark.createDataFrame(TEXTS, "doc_id long, text string, source string")
    rows = rows.withColumns({"lang": F.lit("en"), "n_chars": F.length("text").cast("long")})
    return rows.withColumns({name: F.lit("mine") for name in CLASHING})


@pytest.fixture(scope="session")
def documents(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")


@pytest.fixture(scope="session")
def tokenizers():
    import os
    return os.environ["TOKENIZER_DIR"]
