import pytest

# Made-up texts: null, empty, without letters, very long, repeated, and with odd white space.
ODD_TEXTS = [
    None,
    "",
    " \t\n",
    "123 !?",
    "one two three",
    "One  TWO\tthree",
    "same line here\nsame line here\n\nsame line here",
    "die kleine katze schläft heute nicht " * 40,
    "the quick brown fox jumps over the lazy dog and runs away " * 60,
    "the quick brown fox jumps over the lazy dog and runs away " * 60,
    "word " * 30_000,
    "ünï-cödé 日本語 😀 <|endoftext|> it's",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """The odd texts with a null source and columns whose names operators use themselves."""
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 2}", "x", -1) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, score string, shard int").persist()


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
