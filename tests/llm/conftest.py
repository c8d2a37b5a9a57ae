import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, words=60, letters="abcdefgh"):
    """Invented words; texts of one seed are equal."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(200)]
    return " ".join(rng.choices(vocabulary, k=words))


@pytest.fixture(scope="session")
def made_up():
    return prose


@pytest.fixture(scope="session")
def odd_texts():
    """Texts made up for the tests: missing, empty, blank, signs only, long, repeated and with characters of all sizes."""
    long = prose(1, 30_000)
    return [None, "", " \n\t ", "!!! ... 42", "a", "A b", "naïve Ünïcode \U0001f600 漢字 é", "x" * 5_000, "aaaa aaa aa a" * 9,
            "it's we'll I'D 123abc __init__  two  blanks\r\n", "tab\tand\x0bother\x1cblanks\xa0here", long, long, prose(2), prose(2), prose(3)]


@pytest.fixture
def odd_documents(spark, odd_texts):
    """The odd texts, with null ids, languages and sources, a repeated row, and columns that operators make themselves."""
    rows = [(i if i != 3 else None, text, "xx" if i % 3 else None, None if i % 4 == 0 else "src", i) for i, text in enumerate(odd_texts)]
    return spark.createDataFrame([*rows, rows[-1]], SCHEMA).selectExpr(
        "*", "1 as shard", "2 as slot", "'x' as leaks", "0 as id", "0 as fp", "0 as node", "0 as start", "0 as tokens").repartition(3)
