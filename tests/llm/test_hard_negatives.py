import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from deliverylens.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score int"


def plain_negatives(rows, every):
    """All scores computed one by one, in Python's exact integers."""
    found = {}
    for i, vector, label, _ in rows:
        if i is not None and label is not None and vector and all(x is not None and math.isfinite(x) for x in vector):
            one = (label, vector)
            found[i] = min(found.get(i, one), one)
    whole = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, (_, v) in found.items()}
    out = set()
    for a in (i for i in found if i % every == 0):
        scores = sorted((-sum(x * y for x, y in zip(whole[a], whole[i], strict=True)), i) for i in found if len(whole[i]) == len(whole[a]))
        for less, p in [(s, i) for s, i in scores if i != a and found[i][0] == found[a][0]][:5]:
            fit = [(s, i) for s, i in scores if found[i][0] != found[a][0] and 50 * -less <= 100 * -s <= 95 * -less]
            out |= {(a, p, rank, i, -less, -s) for rank, (s, i) in enumerate(fit[:3], 1)}
    return out


def made_up_vectors(seed, n, scale=1.0, size=6):
    rng = random.Random(seed)
    rows = [(i, [rng.gauss(0, scale) for _ in range(size)], rng.randint(0, 2), 0) for i in range(n)]
    # Equal vectors, so that scores tie.
    return rows + [(n + i, rows[i % 7][1], i % 3, 0) for i in range(n // 2)]


@pytest.mark.parametrize("scale", [0.2, 50.0, 1e5])
def test_negatives_equal_all_pairs(spark, monkeypatch, scale):
    # Small blocks, so that several meet.
    monkeypatch.setattr(hard_negatives, "BLOCK", 20)
    rows = made_up_vectors(int(scale), 90, scale)
    got = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 4 == 0).collect()
    assert {tuple(r) for r in got} == plain_negatives(rows, 4) and len(got) == len(set(got)) > 100


def test_odd_rows(spark):
    rows = made_up_vectors(3, 30) + [
        (None, [1.0] * 6, 1, 0), (200, None, 1, 0), (204, [], 1, 0), (208, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1, 0),
        (212, [float("nan")] * 6, 1, 0), (216, [float("inf")] * 6, 1, 0), (220, [1.0] * 6, None, 0), (224, [0.0] * 6, 1, 0),
        (228, [0.5, 0.5], 1, 0), (232, [0.5, 0.5], 1, 0), (233, [0.4, 0.4], 2, 0), (-4, [0.3] * 6, 1, 0)]
    df = spark.createDataFrame(rows + rows[:9], SCHEMA)
    assert {tuple(r) for r in hard_negatives.mine(df, F.col("vec_id") % 4 == 0).collect()} == plain_negatives(rows, 4)
    assert hard_negatives.mine(df.limit(0), F.col("vec_id") % 4 == 0).collect() == []
    assert hard_negatives.mine(df, F.lit(None).cast("boolean")).collect() == []


@pytest.mark.parametrize("largest", [3, 255, 40_000, 10**12])
def test_packed_products_are_exact(largest):
    rng = np.random.default_rng(largest)
    vectors, anchors = (rng.integers(-largest, largest + 1, (n, 5)) for n in (11, 3))
    want = [[sum(int(x) * int(y) for x, y in zip(a, v, strict=True)) for v in vectors] for a in anchors]
    want = np.clip(np.array(want, object), -2**63, 2**63 - 1).tolist()
    assert hard_negatives.products(vectors.astype(float), anchors.astype(float)).tolist() == want
