from collections import Counter, defaultdict

from deliverylens.llm.sharding import interleave


def _shards(rows):
    slots = defaultdict(list)
    for row in rows:
        slots[row["shard"]].append(row["slot"])
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    return {shard: len(found) for shard, found in slots.items()}


def test_shards_are_equal_and_share_the_mixture(spark):
    # One source holds most rows, one a single row, and one has no name.
    sources = ["hot"] * 700 + ["warm"] * 240 + [None] * 80 + ["one"]
    df = spark.createDataFrame(list(enumerate(sources)), "doc_id long, source string").repartition(5)
    rows = interleave(df, shards=8).collect()
    sizes = _shards(rows)
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) <= 1
    mixture = Counter((r["source"], r["shard"]) for r in rows)
    for source, n in Counter(sources).items():
        assert all(abs(mixture[source, shard] - n / 8) <= 2 for shard in range(8))
    again = {(r["doc_id"], r["shard"], r["slot"]) for r in interleave(df.repartition(2), shards=8).collect()}
    assert again == {(r["doc_id"], r["shard"], r["slot"]) for r in rows}


def test_odd_rows_keep_their_columns(odd_documents):
    rows = interleave(odd_documents, shards=3).collect()
    assert len(rows) == 17 and max(_shards(rows).values()) == 6
    assert set(rows[0].asDict()) == set(odd_documents.columns)


def test_more_shards_than_rows_and_no_rows(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, source string")
    assert sorted(_shards(interleave(df, shards=5).collect()).values()) == [1, 1]
    assert interleave(df.where("doc_id > 9"), shards=5).collect() == []
