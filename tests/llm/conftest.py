import pytest

# Texts made up for the tests: null, empty, blank, ties, non-ASCII, markers and a very long one.
ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "One two\nthree  four five six seven eight nine ten",
    "One two\nthree  four five six seven eight nine ten",
    "one TWO three four FIVE six seven eight nine ten",
    "été naïve straße 中文 – “quoted” don't we've 12½ <|im_end|>",
    "%%% $$$ | & < >\n\n\nsame line here\nsame line here\nsame line here",
    "word " * 40_000,
]


@pytest.fixture()
def odd_docs(spark):
    """Odd texts, with extra columns whose names the operators use themselves."""
    rows = [(i, text, "x", i, "y") for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, print string, id long, kept string").repartition(3)


@pytest.fixture()
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, print string, id long, kept string")
