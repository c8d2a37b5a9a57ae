import datetime as dt
import random

from pyspark.sql import functions as F

from deliverylens.operators.contains_join import contains_join
from deliverylens.operators.interval_counts import count_points_in_windows
from deliverylens.operators.sequence import with_successor


def _ts(day, hour=0, minute=0):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=day, hours=hour, minutes=minute)


def test_interval_counts_match_brute_force(spark):
    rnd = random.Random(7)
    keys = ["hot"] * 8 + ["a", "b", None]
    points = [(rnd.choice(keys), _ts(rnd.randint(0, 60), rnd.randint(0, 23)), rnd.randint(0, 500), rnd.choice("cm"))
              for _ in range(600)]
    # Points exactly on window bounds and a point without a time.
    points += [("hot", _ts(10), 5, "c"), ("hot", _ts(20), 7, "c"), ("a", None, 1, "c")]
    windows = []
    for i in range(60):
        s = rnd.randint(0, 60)
        windows.append((i, rnd.choice(keys), _ts(s), _ts(s + rnd.randint(0, 20), rnd.randint(0, 23))))
    windows += [(100, "hot", _ts(10), _ts(20)), (101, "hot", _ts(30), _ts(29)), (102, "a", None, _ts(5))]
    pdf = spark.createDataFrame(points, "k string, ts timestamp, v long, kind string")
    wdf = spark.createDataFrame(windows, "id int, k string, s timestamp, e timestamp")
    got = {r["id"]: r for r in count_points_in_windows(
        wdf, pdf, window_id="id", key="k", start="s", end="e", ts="ts", value="v",
        kind="kind", kinds=["c", "m"]).collect()}
    for wid, k, s, e in windows:
        for g in "cm":
            hits = [p for p in points if k is not None and p[0] == k and p[1] is not None and s is not None
                    and s <= e and s <= p[1] <= e and p[3] == g]
            r = got.get(wid)
            n = (r[f"n_{g}"] or 0) if r else 0
            total = (r[f"total_{g}"] or 0) if r else 0
            assert n == len(hits), (wid, g)
            assert total == sum(p[2] for p in hits), (wid, g)


def test_successor_crosses_month_buckets(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(300):
        rows.append((i, rnd.choice(["P", "Q"]), _ts(rnd.randint(0, 120), rnd.randint(0, 23)),
                     rnd.choice(["failed", "success", "canceled"])))
    rows.append((1000, "P", rows[0][2], "failed"))  # same instant as another row: id breaks the tie
    df = spark.createDataFrame(rows, "id long, g string, t timestamp, status string")
    got = {r["id"]: r["next_id"] for r in with_successor(df, ["g"], "t", "id", ["id", "status"]).collect()}
    for g in ["P", "Q"]:
        ordered = sorted([r for r in rows if r[1] == g], key=lambda r: (r[2], r[0]))
        for a, b in zip(ordered, ordered[1:] + [None]):
            assert got[a[0]] == (b[0] if b else None)


def test_contains_join_pairs_each_row_with_each_key_once(spark):
    refs = spark.createDataFrame([(1, "FEAT/APAY-12"), (2, "MAIN"), (3, "HOTFIX/PAY-3-PAY"), (3, "HOTFIX/PAY-3-PAY"), (4, ""), (5, None)],
                                 "id int, ref string")
    keys = spark.createDataFrame([("PAY",), ("PAY",), ("APAY",), ("OPS",), ("",), (None,)], "k string")
    pairs = sorted(tuple(r) for r in contains_join(refs, "ref", keys, "k").select("id", "k").collect())
    assert pairs == [(1, "APAY"), (1, "PAY"), (3, "PAY"), (3, "PAY")]
    assert contains_join(refs, "ref", keys.where("false"), "k").collect() == []
