"""Near-duplicate documents by SimHash fingerprints.

Documents with equal fingerprints form one class at once. To link different
fingerprints, each is filed under a few patterns of kept bits: two fingerprints that
differ in two bits at most agree on at least one pattern. Inside a file, a table of
Hamming distances to fixed reference fingerprints (pivots) discards most pairs - two
fingerprints can't be closer than the difference of their distances to any pivot -
and the survivors are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deliverylens.operators.components import connected_components
from deliverylens.sources.staging import staged

SEED = 42
#: Files with more fingerprints than this are filed again under more kept bits.
LARGE_FILE = 512
#: Reference fingerprints; any fixed, well-spread values do.
PIVOTS = np.random.default_rng(7).integers(0, 2**64, size=16, dtype=np.uint64)


def fingerprint_bytes(text: bytes, words: int = 3) -> int:
    """The 64-bit SimHash of a text over shingles of ``words`` words.

    A bit is set if it is set in more than half of the shingles' hashes, repeats
    included. A text of fewer words is one shingle; one of none has fingerprint 0.
    """
    parts = text.lower().split()  # on bytes: A-Z only, ASCII white space only
    if not parts:
        return 0
    if len(parts) <= words:
        return xxhash.xxh64_intdigest(b" ".join(parts), SEED)
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate(([0], ends[: len(parts) - words] + 1)).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], SEED) for i, j in zip(starts, ends[words - 1:].tolist(), strict=True)], dtype=np.uint64)
    # Little-endian bits, in slices so that a very long text needs little memory.
    ones = sum(np.unpackbits(hashes[i:i + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
               for i in range(0, len(hashes), 65_536))
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, words: int = 3) -> Column:
    """SimHash of a text as a signed long that holds the 64 bits; a null text counts as empty."""

    @F.arrow_udf("bigint")
    def hashed(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            found = np.fromiter((fingerprint_bytes(x or b"", words) for x in batch.cast(pa.binary()).to_pylist()), np.uint64, len(batch))
            yield pa.array(found.view(np.int64))

    return hashed(text)


def _patterns(bits: list[int], distance: int) -> list[int]:
    """Masks of kept bits, one of which any ``distance`` changes of ``bits`` leave untouched."""
    parts = [part.tolist() for part in np.array_split(np.array(bits), distance + 2)]
    masks = []
    for dropped in combinations(range(len(parts)), distance):
        masks.append(sum(1 << bit for i, part in enumerate(parts) if i not in dropped for bit in part))
    return masks


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _filed(prints: DataFrame, masks: list[int]) -> DataFrame:
    """Each fingerprint once a mask: ``mask`` is all bits fixed so far, ``kept`` their values."""
    return (prints.withColumn("mask", F.explode(F.array(*[F.lit(_signed(m)) for m in masks])))
            .withColumn("kept", F.col("fp").bitwiseAND(F.col("mask"))))


def close_pairs(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs among different fingerprints at most ``distance`` bits apart."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    order = np.argsort(table[:, 0], kind="stable")
    table, sorted_ = table[order], prints[order]
    ends = np.searchsorted(table[:, 0], table[:, 0] + distance, side="right")
    left, right = [], []
    for i in range(len(prints) - 1):
        near = np.abs(table[i + 1:ends[i]] - table[i]).max(axis=1, initial=0) <= distance
        places = np.flatnonzero(near) + i + 1
        places = places[np.bitwise_count(sorted_[places] ^ sorted_[i]) <= distance]
        left.append(np.full(len(places), order[i]))
        right.append(order[places])
    return (np.concatenate(left), np.concatenate(right)) if left else (np.empty(0, int), np.empty(0, int))


def _spanning(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Pairs that connect all close fingerprints; never more than there are fingerprints."""
    parent = list(range(len(prints)))

    def top(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    kept = []
    for i, j in zip(*(x.tolist() for x in close_pairs(prints, distance)), strict=True):
        a, b = top(i), top(j)
        if a != b:
            parent[max(a, b)] = min(a, b)
            kept.append((i, j))
    return kept


def link_fingerprints(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Edges (``a``, ``b``) that connect all different values of ``fp`` within ``distance`` bits.

    Pairs already connected inside one file are left out, so the result stays small
    even where thousands of fingerprints are close to each other. A file that holds
    more than ``LARGE_FILE`` fingerprints is split by further kept bits; after the last
    split a file can't hold more than a few hundred different fingerprints.
    """
    found = None
    everything = list(range(64))
    # Each level: a mask of kept bits, and the bits still free under it.
    levels = [{m: [b for b in everything if not m >> b & 1] for m in _patterns(everything, distance)}]
    while min(map(len, levels[-1].values())) > 9:
        levels.append({m | n: [b for b in free if not n >> b & 1] for m, free in levels[-1].items() for n in _patterns(free, distance)})

    filed = _filed(prints.select("fp"), list(levels[0]))
    for depth in range(len(levels)):
        last = depth + 1 == len(levels)
        sizes = filed.groupBy("mask", "kept").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        filed = staged(filed.join(sizes, ["mask", "kept"]), "filed")
        small = filed if last else filed.where(F.col("n") <= LARGE_FILE)
        edges = (small.groupBy("mask", "kept").agg(F.collect_list("fp").alias("fps"))
                 .select(_edges_within(F.col("fps"), distance).alias("e")).select(F.inline("e")))
        found = edges if found is None else found.union(edges)
        large = filed.where(F.col("n") > LARGE_FILE)
        if last or large.isEmpty():
            break
        filed = _split_again(large, levels[depth], distance)
    return found


def _split_again(large: DataFrame, level: dict[int, list[int]], distance: int) -> DataFrame:
    """File the members of large files again, each under all finer masks of its file."""
    finer = F.lit(None).cast("array<bigint>")
    for mask, free in level.items():
        masks = F.array(*[F.lit(_signed(mask | more)) for more in _patterns(free, distance)])
        finer = F.when(F.col("mask") == F.lit(_signed(mask)), masks).otherwise(finer)
    return (large.select("fp", F.explode(finer).alias("mask"))
            .withColumn("kept", F.col("fp").bitwiseAND(F.col("mask"))).distinct())


def _edges_within(fps: Column, distance: int) -> Column:
    pair = pa.struct([("a", pa.int64()), ("b", pa.int64())])

    @F.arrow_udf("array<struct<a:bigint,b:bigint>>")
    def linked(files: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in files:
            out = []
            for one in batch:
                values = one.values.to_numpy(zero_copy_only=False)
                out.append([{"a": int(values[i]), "b": int(values[j])} for i, j in _spanning(values.view(np.uint64), distance)])
            yield pa.array(out, pa.list_(pair))

    return linked(fps)


def _classes(df: DataFrame, id_col: str, text_col: str, words: int, distance: int) -> tuple[DataFrame, DataFrame]:
    """Rows as (id, text_hash, fp), and for each fp the ``leader`` of its component.

    A leader is the row with the smallest id, those without an id last.
    """
    rows = staged(df.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                            fingerprint(F.col(text_col), words).alias("fp")), "fingerprints")
    row = F.struct(F.col("id").isNull().alias("no_id"), "id", "text_hash")
    classes = staged(rows.groupBy("fp").agg(F.min(row).alias("leader")), "classes")
    roots = connected_components(link_fingerprints(classes, distance))
    rooted = classes.join(roots, F.col("fp") == F.col("node"), "left").select("fp", "leader", F.coalesce("root", "fp").alias("root"))
    leaders = rooted.groupBy("root").agg(F.min("leader").alias("leader"))
    return rows, rooted.select("fp", "root").join(leaders, "root").select("fp", "leader")


def near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3,
                    distance: int = 2) -> DataFrame:
    """One row a row of ``df``: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked if their fingerprints differ in ``distance`` bits or fewer;
    ``component_id`` is the smallest id that can be reached over links, the document's
    own included. Null and empty texts have fingerprint 0 and are linked like others.
    Rows without an id belong to a component but don't name it. Repeated ids keep a row
    each. Other columns of ``df`` are ignored.
    """
    rows, leaders = _classes(df, id_col, text_col, words, distance)
    return rows.join(leaders, "fp").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
        F.col("leader.id").alias("component_id"))


def keep_one(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, distance: int = 2) -> DataFrame:
    """The rows of ``df`` with one document left of each near-duplicate component.

    The document with the smallest id stays. Of rows that repeat both its id and its
    text one stays, whatever their other columns hold.
    """
    _, leaders = _classes(df, id_col, text_col, words, distance)
    kept = leaders.select(F.col("leader.id").alias("kept_id"), F.col("leader.text_hash").alias("kept_hash")).distinct()
    others = [F.col(f"row.`{c}`").cast("string") for c in df.columns if c not in (id_col, text_col)]
    repeats = Window.partitionBy("kept_id", "kept_hash").orderBy(*others or [F.lit(0)])
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"))
    return (rows.join(kept, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("hash") == F.col("kept_hash")))
            .withColumn("nth", F.row_number().over(repeats)).where("nth = 1").select("row.*"))
