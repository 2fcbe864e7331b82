import pytest

LONG = " ".join(f"word{i % 997}x{i % 31}" for i in range(60_000))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null, empty, very long and repeated texts, a repeated row, and columns that bear the
    names of the operators' own ones."""
    texts = [None, "", "  \n\t ", "one", "One  two", "one two", LONG, LONG + " end", "é 中 ü", "a\nb\n\na\nb", "12 34 !!"]
    rows = [(i, t, None if i % 3 else "en", None if i % 2 else "s", i, "x", 1, "y", 0) for i, t in enumerate(texts)]
    names = "doc_id string, text string, lang string, source string, id long, code string, n long, cuts string, taken int"
    return spark.createDataFrame([*rows, rows[5]], names.replace("doc_id string", "doc_id long"))


@pytest.fixture
def no_documents(odd_documents):
    return odd_documents.limit(0)
