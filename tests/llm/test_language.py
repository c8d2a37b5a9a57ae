import random

import pytest
from pyspark.sql import functions as F

from deliverylens.llm import language

SOUNDS = {"aa": "aeioumn", "kk": "ktrpsi", "zz": "zwvyxo"}


@pytest.fixture(scope="module")
def model(spark, made_up):
    rows = [(lang, made_up(i, 80, letters)) for lang, letters in SOUNDS.items() for i in range(40)]
    return language.train(spark.createDataFrame([*rows, (None, "unlabelled"), ("aa", None)], "lang string, text string"))


def test_held_out_texts_get_their_language(spark, made_up, model):
    rows = [(lang, made_up(1_000 + i, 30, letters)) for lang, letters in SOUNDS.items() for i in range(30)]
    found = spark.createDataFrame(rows, "lang string, text string").select("lang", language.detect(F.col("text"), model).alias("f")).collect()
    assert sum(r["lang"] == r["f"]["lang_pred"] for r in found) >= 0.97 * len(found)
    assert all(0 <= r["f"]["score"] <= 1 for r in found)


def test_mixed_text_gets_its_proportions(made_up, model):
    # Two parts of the first language to one of the second.
    languages, shares, *_ = model.mixture(made_up(7, 400, SOUNDS["aa"]) + " " + made_up(8, 200, SOUNDS["kk"]))
    assert languages == ["aa", "kk"] and abs(shares[0] - 0.67) < 0.08 and abs(sum(shares) - 1) < 1e-6
    assert model.mixture(made_up(9, 400, SOUNDS["zz"]))[0] == ["zz"]


def test_odd_texts(odd_documents, model):
    rows = odd_documents.select("text", language.detect(F.col("text"), model).alias("f")).collect()
    assert len(rows) == 17
    for row in rows:
        assert (row["f"]["lang_pred"] == "und") == (not any(c.isalpha() for c in row["text"] or ""))


def test_no_labelled_rows(odd_documents):
    model = language.train(odd_documents.where("false"))
    rows = odd_documents.select(language.detect(F.col("text"), model).alias("f")).collect()
    assert {(r["f"]["lang_pred"], r["f"]["score"]) for r in rows} == {("und", 0.0)}


def test_numerals_are_no_letters(model):
    assert all(model.mixture(text) == ([], [], 0.0, 0.0) for text in ("½ ²", "Ⅷ", "12 _ 3"))


def test_random_letters_fit_no_language(made_up, model):
    rng = random.Random(1)
    for i in range(60):
        jumble = " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(5 + i))
        assert model.mixture(jumble)[3] < 0
        assert all(model.mixture(made_up(2_000 + i, 5 + i, letters))[3] > 0 for letters in SOUNDS.values())
