import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from deliverylens.llm import sharding, simhash, vectors
from deliverylens.operators.components import connected_components


def _components(n, linked):
    """Smallest reachable place of each of n places, by brute force."""
    root = list(range(n))
    changed = True
    while changed:
        changed = False
        for i, j in linked:
            low = min(root[i], root[j])
            changed |= root[i] != root[j]
            root[i] = root[j] = low
    return root


def test_components_of_chains_stars_and_loops(spark):
    rng = np.random.default_rng(2)
    edges = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 560)] + [(7, 7), (None, 3), (9, 8), (8, 9)]
    edges += [tuple(x) for x in rng.integers(1_000, 1_200, (150, 2)).tolist()]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    real = [(a, b) for a, b in edges if a is not None and a != b]
    expected = _components(1_200, real)
    assert found == {node: expected[node] for edge in real for node in edge}
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def _simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_classes_of_odd_texts(odd_documents):
    rows = simhash.near_duplicates(odd_documents).collect()
    texts = odd_documents.select("doc_id", "text").collect()
    assert Counter((r["doc_id"], r["fingerprint"]) for r in rows) == Counter((r["doc_id"], f"{_simhash(r['text']):016x}") for r in texts)
    # Equal texts and those without words each form a class, named by the smallest id.
    named = {r["doc_id"]: r["component_id"] for r in rows}
    assert named[12] == 11 and named[14] == 13 and {named[0], named[1], named[2]} == {0}
    assert simhash.near_duplicates(odd_documents.where("false")).collect() == []


@pytest.mark.parametrize("large_file", [4, 512])
def test_close_fingerprints_are_linked(spark, monkeypatch, large_file):
    monkeypatch.setattr(simhash, "LARGE_FILE", large_file)
    rng = np.random.default_rng(4)
    # A dense family a few bits around one value, chains, and unrelated values.
    def flips(n):
        return sum(1 << int(b) for b in rng.choice(64, n, replace=False))

    prints = [flips(30)]
    prints += [prints[0] ^ flips(int(rng.integers(1, 5))) for _ in range(120)]
    for _ in range(30):
        prints.append(prints[-1] ^ flips(2))
    prints = sorted({*prints, *(flips(32) for _ in range(200))})
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    linked = [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2]
    found = simhash.link_fingerprints(spark.createDataFrame([(p,) for p in signed], "fp long"), 2).collect()
    place = {p: i for i, p in enumerate(signed)}
    edges = [(place[r["a"]], place[r["b"]]) for r in found]
    assert set(edges) <= {*linked, *((j, i) for i, j in linked)}
    assert _components(len(prints), edges) == _components(len(prints), linked)


def test_one_document_of_each_class_stays(odd_documents):
    kept = simhash.keep_one(odd_documents)
    classes = {r["component_id"] for r in simhash.near_duplicates(odd_documents).collect()}
    rows = kept.collect()
    assert kept.columns == odd_documents.columns and len(rows) == len({r["doc_id"] for r in rows})
    assert {r["doc_id"] for r in rows} == classes


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(5)
    centre = rng.normal(size=(6, 32))
    # Tight groups, copies, scaled copies, and vectors that can't be compared.
    rows = [c + rng.normal(scale=0.12, size=32) for c in centre for _ in range(40)] + list(rng.normal(size=(300, 32)))
    rows += [rows[0]] * 30 + [rows[1] * 1e3, rows[1] * 1e-3]
    table = [(i, [float(np.float32(x)) for x in v]) for i, v in enumerate(rows)]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] + [1.0] * 31, [float("inf")] * 32, [1.0] * 8, [1.0] * 8]
    table += [(1_000 + i, v) for i, v in enumerate(odd)]
    found = {r["vec_id"]: r for r in vectors.near_duplicates(spark.createDataFrame(table, "vec_id long, embedding array<float>").repartition(4)).collect()}
    units = vectors.unit(np.array([v for _, v in table[:len(rows)]]))
    near = units @ units.T >= 0.95
    expected = near.sum(axis=1) - 1
    links = np.array([found[i]["n_links"] for i in range(len(rows))])
    assert (links <= expected).all() and links.sum() >= 0.99 * expected.sum()
    roots = _components(len(rows), [(int(i), int(j)) for i, j in zip(*np.nonzero(near), strict=True) if i > j])
    assert np.mean([found[i]["component_id"] == roots[i] for i in range(len(rows))]) > 0.99
    assert [found[1_000 + i]["n_links"] for i in range(8)] == [0] * 6 + [1, 1] and found[1_007]["component_id"] == 1_006
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found.values())


def test_large_keys_are_compared_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(vectors, "PIECE", 16)
    rng = np.random.default_rng(6)
    rows = [(i, (np.ones(16) + rng.normal(scale=0.01, size=16)).tolist()) for i in range(90)]
    found = vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {(r["n_links"], r["component_id"]) for r in found} == {(89, 0)}


def test_columns_may_have_any_name(spark):
    names = ["_id", "_hash", "_own", "_nth", "_h", "_src", "_hb", "_start", "_rank", "_in", "_at", "row", "id", "hash", "kept_id"]
    df = spark.createDataFrame([(i, f"text number {i % 3} of three", "s") for i in range(6)], "doc_id long, text string, source string").selectExpr(
        "*", *[f"'{name}' as `{name}`" for name in names])
    one, dealt = simhash.keep_one(df), sharding.interleave(df, shards=2)
    assert one.columns == df.columns and dealt.columns == [*df.columns, "shard", "slot"]
    assert sorted(r.doc_id for r in one.collect()) == [0, 1, 2]
    assert sorted((r.shard, r.slot) for r in dealt.collect()) == [(s, i) for s in range(2) for i in range(3)]
    assert all(r[name] == name for r in [*one.collect(), *dealt.collect()] for name in names)
