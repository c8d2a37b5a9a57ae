import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from deliverylens.llm import spelling


def one_edit(a, b):
    """Whether exactly one inserted, deleted or replaced letter lies between two words."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(words, least_length=5, least_count=3):
    n = {w: c for w, c in Counter(w for w in words if w and len(w) >= least_length).items() if c >= least_count}
    near = {w: [v for v in n if v != w and one_edit(v, w)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


@pytest.mark.parametrize("letters, longest", [("ab", 9), ("abé", 13), ("a", 40)])
def test_variants_equal_all_pairs(spark, letters, longest):
    rng = random.Random(longest)
    # Made up for the test: few letters, so that most words have near words, and runs of one letter.
    words = [w for _ in range(250) for w in ["".join(rng.choices(letters, k=rng.randint(1, longest)))] * rng.choice([1, 3, 4, 9, 30])]
    df = spark.createDataFrame([(w,) for w in [*words, None]], "word string").repartition(3)
    assert {tuple(r) for r in spelling.variants(df).collect()} == plain_variants(words)


def test_forms_lead_to_the_last(spark):
    words = ["abcde"] * 3 + ["abcdf"] * 6 + ["abcgf"] * 12 + ["abhgf"] * 24 + ["aihgf"] * 48 + ["jihgf"] * 96
    got = {r.word: r.root for r in spelling.variants(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert set(got.values()) == {"jihgf"} and len(got) == 6


def test_very_long_words(spark):
    long = "xy" * 20_000
    got = spelling.variants(spark.createDataFrame([(w,) for w in [long] * 9 + [long + "z"] * 3 + ["y" + long[1:]] * 3], "word string")).collect()
    assert {(r.n, r.n_near, r.root == long) for r in got} == {(9, 2, True), (3, 1, True)}


def test_words_of_odd_texts(spark, odd_texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(odd_texts)], "id int, text string")
    for r in df.select("id", spelling.words(F.col("text")).alias("words")).collect():
        text = odd_texts[r.id]
        lower = text and re.sub("[A-Z]", lambda m: m[0].lower(), text)
        assert r.words == (None if text is None else re.findall("[a-zÀ-ÿ]+", lower))


def test_no_words(spark):
    assert spelling.variants(spark.createDataFrame([], "word string")).collect() == []


def test_equal_endings_are_one_state():
    found = spelling.Acceptor(sorted(a + b for a in "abc" for b in ("xing", "ying", "ed")))
    reached, open_states = set(), [0]
    while open_states:
        state = open_states.pop()
        if state not in reached:
            reached.add(state)
            open_states += found.steps[state].values()
    # Start, after a letter, after x or y, i, n, e, and the end.
    assert len(reached) == 7
