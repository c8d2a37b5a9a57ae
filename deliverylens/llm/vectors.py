"""Near-duplicate vectors by cosine, with binary codes that spare most exact comparisons.

Every vector is turned by one random rotation and reduced to the signs of its
coordinates, with a correction factor stored beside them. A code and another vector
then give an unbiased estimate of the cosine, and a bound on its error. Only pairs
whose estimate could reach the threshold are computed in full.

Candidates share a key: the sides of a few random planes on which a vector lies. Keys
are drawn several times, so that close vectors share at least one of them almost
surely. A pair that shares several keys is counted under the first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deliverylens.operators.components import connected_components
from deliverylens.sources.staging import staged

#: Vectors that one key should gather on average, and the most that are compared in one piece.
WANTED, PIECE = 128, 1_024
#: Share of close pairs that the keys may miss.
MISSED = 0.002
#: Standard errors that an estimate may be off.
SURE = 4.0


def key_plan(vectors: int, threshold: float) -> tuple[int, int]:
    """Planes a key and number of keys, for so many vectors."""
    planes = max(1, math.ceil(math.log2(max(2, vectors / WANTED))))
    shared = (1 - math.acos(threshold) / math.pi) ** planes
    return planes, max(1, math.ceil(math.log(MISSED) / math.log1p(-shared)))


def rotation(size: int) -> np.ndarray:
    """A fixed random rotation of vectors with ``size`` coordinates."""
    q, r = np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1 in double precision, free of overflow."""
    wide = vectors.astype(np.float64)
    wide = wide / np.abs(wide).max(axis=1, keepdims=True)
    return wide / np.linalg.norm(wide, axis=1, keepdims=True)


def encode(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of the rotated vectors, and the cosine between each vector and its code."""
    turned = units @ rotation(units.shape[1])
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / math.sqrt(units.shape[1])


def close(units: np.ndarray, codes: np.ndarray, factors: np.ndarray, threshold: float,
          others: slice) -> tuple[np.ndarray, np.ndarray]:
    """Places (i, j) with a cosine of at least ``threshold``, i any vector and j one of ``others``."""
    size = units.shape[1]
    signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
    turned = (units[others] @ rotation(size)).astype(np.float32)
    estimate = (signs @ turned.T) / (math.sqrt(size) * factors[:, None])
    error = SURE * np.sqrt(np.maximum(0, 1 - factors**2) / factors**2 / max(1, size - 1))
    i, j = np.nonzero(estimate + error[:, None] >= threshold)
    j += others.start
    exact = np.concatenate([np.einsum("ij,ij->i", units[i[k:k + 65_536]], units[j[k:k + 65_536]])
                            for k in range(0, len(i), 65_536)] or [np.empty(0)])
    return i[exact >= threshold], j[exact >= threshold]


def _index(vector: Column, planes: int, keys: int) -> Column:
    """Keys, code and correction factor; null where a vector can't be compared."""
    kind = pa.struct([("keys", pa.list_(pa.int64())), ("code", pa.binary()), ("factor", pa.float64())])

    @F.arrow_udf("struct<keys:array<bigint>,code:binary,factor:double>")
    def indexed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out: list[dict | None] = [None] * len(batch)
            by_size: dict[int, list[int]] = {}
            rows = [one.values.to_numpy(zero_copy_only=False) if one.is_valid else np.empty(0) for one in batch]
            for i, row in enumerate(rows):
                # A null component is read as not a number.
                if len(row) and np.isfinite(row.astype(np.float64)).all() and row.any():
                    by_size.setdefault(len(row), []).append(i)
            for size, places in by_size.items():
                units = unit(np.stack([rows[i] for i in places]))
                codes, factors = encode(units)
                sides = units @ np.random.default_rng([size, planes]).normal(size=(size, planes * keys)) > 0
                packed = sides.reshape(len(units), keys, planes) @ (1 << np.arange(planes, dtype=np.int64))
                # Vectors of different sizes never share a key.
                packed = packed * 65_537 + size
                for i, key, code, factor in zip(places, packed, codes, factors, strict=True):
                    out[i] = {"keys": key, "code": code.tobytes(), "factor": factor}
            yield pa.array(out, kind)

    return indexed(vector)


def _compared(members: Column, threshold: float) -> Column:
    """For the vectors that share a key: how many copies each is linked to here, and one of them.

    Members know their half: halves are compared with each other, and with themselves
    only where a key has a single piece or both halves are the same one.
    """
    kind = pa.list_(pa.struct([("node", pa.int64()), ("links", pa.int64()), ("other", pa.int64())]))

    @F.arrow_udf("array<struct<node:bigint,links:bigint,other:bigint>>")
    def compared(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([_links(one.values, threshold) for one in batch], kind)

    return compared(members)


def _links(members: pa.StructArray, threshold: float) -> list[dict]:
    column = {name: members.field(name) for name in ("node", "copies", "nth", "half", "keys", "code", "factor", "vector")}
    half = column["half"].to_numpy(zero_copy_only=False)
    order = np.argsort(half, kind="stable")
    half, column = half[order], {name: values.take(pa.array(order)) for name, values in column.items()}
    n = len(half)
    node, copies, factors = (column[c].to_numpy(zero_copy_only=False) for c in ("node", "copies", "factor"))
    keys, vectors = (column[c].flatten().to_numpy(zero_copy_only=False).reshape(n, -1) for c in ("keys", "vector"))
    units, nth = unit(vectors), column["nth"][0].as_py()
    codes = np.frombuffer(b"".join(column["code"].to_pylist()), np.uint8).reshape(n, -1)
    second = int(np.searchsorted(half, 1))
    crossed = second < n
    links, parent = np.zeros(n, np.int64), np.arange(n)
    for start in range(second if crossed else 0, n, 256):
        i, j = close(units, codes, factors, threshold, slice(start, min(n, start + 256)))
        kept = (i < second) if crossed else (i < j)
        i, j = i[kept], j[kept]
        first = ~(keys[i, :nth] == keys[j, :nth]).any(axis=1)
        i, j = i[first], j[first]
        links += np.bincount(i, weights=copies[j], minlength=n).astype(np.int64)
        links += np.bincount(j, weights=copies[i], minlength=n).astype(np.int64)
        for a, b in zip(i.tolist(), j.tolist(), strict=True):
            while parent[a] != a:
                parent[a] = a = parent[parent[a]]
            while parent[b] != b:
                parent[b] = b = parent[parent[b]]
            parent[max(a, b)] = min(a, b)
    return [{"node": int(node[i]), "links": int(links[i]), "other": int(node[parent[i]])} for i in np.flatnonzero(links)]


def near_duplicates(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.95) -> DataFrame:
    """One row a vector: its id, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors found with a cosine of at least ``threshold``,
    ``component_id`` is the smallest id that links lead to, the vector's own included,
    and ``kept`` says whether that is its own. No pair below the threshold is linked;
    a few in a thousand above it may be missed. Vectors that are null, empty or zero, or
    hold a null or non-finite component, are linked with nothing, not even their copies.
    Vectors of different sizes are never linked. Rows without an id are counted as links.
    """
    rows = df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    vectors = rows.groupBy("vector").agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"))
    planes, keys = key_plan(rows.count(), threshold)
    indexed = staged(vectors.withColumn("node", F.xxhash64("vector")).withColumn("at", _index(F.col("vector"), planes, keys)), "vectors")
    usable = indexed.where("at is not null")

    filed = (usable.select("node", "copies", "vector", "at.*").select("*", F.posexplode("keys").alias("nth", "key")))
    sizes = (usable.select(F.posexplode("at.keys").alias("nth", "key")).groupBy("nth", "key").agg(F.count(F.lit(1)).alias("n"))
             .where("n > 1").withColumn("pieces", F.ceil(F.col("n") / PIECE).cast("int")).drop("n"))
    # A key with many vectors is cut into pieces, and every two pieces are compared by a task of their own.
    mine = F.pmod(F.xxhash64("node", "key"), F.col("pieces")).cast("int")
    pieces = (filed.join(sizes, ["nth", "key"]).withColumn("mine", mine)
              .withColumn("its", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
              .withColumn("half", (F.col("mine") > F.col("its")).cast("int")))
    member = F.struct("node", "copies", "nth", "half", "keys", "code", "factor", "vector")
    found = staged(
        pieces.groupBy("nth", "key", F.least("mine", "its").alias("low"), F.greatest("mine", "its").alias("high"))
        .agg(F.collect_list(member).alias("members")).where(F.size("members") > 1)
        .select(F.inline(_compared(F.col("members"), threshold))), "links")

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b"))).withColumnRenamed("node", "member")
    rooted = (usable.select("node", "copies", "first_id").join(links, "node", "left")
              .join(roots, F.col("node") == F.col("member"), "left").withColumn("root", F.coalesce("root", "node")))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = rooted.join(named, "root").select(
        F.col("node").alias("class"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return (rows.withColumn("node", F.xxhash64("vector")).join(classes, F.col("node") == F.col("class"), "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.when(F.col("class").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(False))))
