import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SOUNDS = {"aa": "aeioumn", "kk": "ktrpsi"}


@pytest.fixture(scope="module")
def folder(spark, made_up, odd_texts, tmp_path_factory):
    """A small corpus made up for the tests: prose, copies, random letters, odd and poor texts, and a quoted benchmark item."""
    rng = random.Random(4)
    item = made_up(900, 40, SOUNDS["aa"])
    good = [(i, made_up(i, 60, SOUNDS["aa" if i % 2 else "kk"]), "aa" if i % 2 else "kk") for i in range(100)]
    poor = [(200 + i, made_up(200 + i, 60, SOUNDS["aa"]).replace(" ", " %%% "), "aa") for i in range(60)]
    jumbled = [(300 + i, " ".join("".join(rng.choices("bcdfghjlqvwxyz", k=5)) for _ in range(40)), None) for i in range(20)]
    copies = [(400 + i, good[i][1].upper(), None) for i in range(10)]
    quoting = [(500, f"{made_up(901, 20, SOUNDS['aa'])} {item} {made_up(902, 20, SOUNDS['aa'])}", "aa")]
    odd = [(600 + i, text, None) for i, text in enumerate(odd_texts[:4])] + [(None, None, None), good[5]]
    path = tmp_path_factory.mktemp("corpus")
    documents = spark.createDataFrame([*good, *poor, *jumbled, *copies, *quoting, *odd], "doc_id long, text string, lang string")
    (documents.withColumns({"source": F.lit("made up"), "found": F.lit(1), "row": F.lit(2), "leaks": F.lit(3), "_id": F.lit(4)})
     .write.parquet(str(path / "documents.parquet")))
    (spark.createDataFrame([(i, int(i < 200)) for i, *_ in good + poor], "doc_id long, quality int").write.parquet(str(path / "labels.parquet")))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(str(path / "benchmark.parquet"))
    return str(path)


def test_each_stage_drops_its_own_kind(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns
        kept.append([r["doc_id"] for r in docs.select("doc_id").collect()])
    known, good, single, clean = map(set, kept)
    assert None not in known and not known & {*range(300, 320), *range(600, 604)}
    assert {*range(100), *range(200, 260), *range(400, 410), 500} <= known
    assert not good & {*range(200, 260)} and len(good & {*range(100)}) >= 98
    assert not single & {*range(400, 410)} and len(kept[2]) == len(single)
    assert single - clean == {500}


def test_empty_tables_stay_empty(spark, folder):
    nothing = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, nothing, folder).count() == 0
