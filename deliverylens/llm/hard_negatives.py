"""Mine hard negatives: vectors of another label that score almost as high as a true match.

Components become whole numbers, so scores are exact and ties are real. Products are
packed: several vectors' components stand in separate fields of one wide integer, shifted
so that none is negative. One multiplication by an anchor's component then serves all of
them, and each field of the sum holds one vector's score.

Anchors and vectors are dealt into blocks, and a task compares one block of anchors with
one of vectors. No block grows with the number of rows, of a label or of equal vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deliverylens.sources.staging import staged

#: Rows of a block.
BLOCK = 4_096
#: Bits of a whole number that a double holds exactly, and fields of an integer that needs more.
EXACT, WIDE = 53, 8
_LARGEST = 2**63 - 1


def products(vectors: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Inner products of whole-number vectors, one row an anchor and one column a vector.

    Sums stay exact: doubles carry the packed integers where these fit, and Python's
    integers do otherwise. A product that leaves 64 bits becomes the nearest one inside.
    """
    size = vectors.shape[1]
    shift = int(max(np.abs(vectors).max(initial=0), np.abs(anchors).max(initial=0)))
    bits = max(1, (size * (2 * shift) ** 2).bit_length())
    fits = bits <= EXACT
    if not fits:
        whole = np.frompyfunc(int, 1, 1)
        vectors, anchors = whole(vectors), whole(anchors)
    fields = EXACT // bits if fits else WIDE
    width = -(-len(vectors) // fields)
    packed = np.zeros((width, size), vectors.dtype)
    for field in range(fields):
        part = vectors[field * width:(field + 1) * width]
        packed[:len(part)] += (part + shift) * 2 ** (bits * field)
    sums = (anchors + shift) @ packed.T
    if fits:
        sums = sums.astype(np.int64)
    scores = np.concatenate([(sums >> (bits * field)) & (2**bits - 1) for field in range(fields)], axis=1)[:, :len(vectors)]
    moved = shift * (anchors.sum(axis=1)[:, None] + vectors.sum(axis=1)[None, :]) + size * shift**2
    if fits:
        return scores - moved.astype(np.int64)
    return np.clip(scores - moved, -_LARGEST - 1, _LARGEST).astype(np.int64)


def best(scores: np.ndarray, among: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores among the places marked true; ties go to the first."""
    at = np.flatnonzero(among)
    if len(at) > k:
        least = np.partition(scores[at], len(at) - k)[len(at) - k]
        at = at[scores[at] >= least]
    return at[np.argsort(-scores[at], kind="stable")[:k]]


def _partners_of(block: Column, scale: int, positives: int, negatives: int, share: tuple[int, int]) -> Column:
    """The best partners that each anchor of a block finds among its vectors.

    Anchors without known ``positives`` look for these. Others look, for each positive, for
    vectors of another label within the ``share`` of its score, in per cent.
    """
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("anchor", "positive", "positive_score", "other", "score")]))

    @F.arrow_udf("array<struct<anchor:bigint,positive:bigint,positive_score:bigint,other:bigint,score:bigint>>")
    def compared(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([_partners(one.values, scale, positives, negatives, share) for one in batch], kind)

    return compared(block)


def _partners(members: pa.StructArray, scale: int, positives: int, negatives: int, share: tuple[int, int]) -> list[dict]:
    ids, labels = (members.field(c).to_numpy(zero_copy_only=False) for c in ("id", "label"))
    numbers = np.floor(members.field("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(ids), -1) * scale)
    asks = members.field("asks").to_numpy(zero_copy_only=False)
    given = np.flatnonzero(~asks)
    given = given[np.argsort(ids[given], kind="stable")]
    known = members.field("known").to_pylist()
    out = []
    asking = np.flatnonzero(asks)
    for some in (asking[i:i + 256] for i in range(0, len(asking) if len(given) else 0, 256)):
        for anchor, scores in zip(some.tolist(), products(numbers[given], numbers[some]), strict=True):
            same = labels[given] == labels[anchor]
            if known[anchor] is None:
                wanted = [(None, None, best(scores, same & (ids[given] != ids[anchor]), positives))]
            else:
                wanted = []
                for one in known[anchor]:
                    # Rounded to whole scores inside the range.
                    low, high = -(-share[0] * one["score"] // 100), share[1] * one["score"] // 100
                    wanted.append((one["other"], one["score"], best(scores, ~same & (scores >= low) & (scores <= high), negatives)))
            out += [{"anchor": int(ids[anchor]), "positive": positive, "positive_score": score, "other": int(ids[given[i]]), "score": int(scores[i])}
                    for positive, score, places in wanted for i in places.tolist()]
    return out


def mine(df: DataFrame, anchors: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
         scale: int = 256, positives: int = 5, negatives: int = 3, share: tuple[int, int] = (50, 95)) -> DataFrame:
    """For each anchor and positive, the best negatives: one row each.

    ``anchors`` marks the rows to start from. A component x counts as floor(``scale`` * x),
    and a score is the inner product with the anchor; ties go to the smaller id. An
    anchor's positives are its best ``positives`` other rows of the same label. Its
    negatives for a positive are the best ``negatives`` rows of another label whose score
    lies within ``share`` per cent of the positive's. Columns: ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score``, ``negative_score``; all that exist are returned.

    Ids and labels are whole numbers. Rows with a null id, label or vector, or a null or non-finite
    component, take no part. Of rows that share an id only one counts, that with the smallest
    label, then vector. Vectors of different sizes never meet.
    """
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < float("inf"), F.lit(False)))
    row = F.struct(F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor"))
    rows = staged(df.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (F.size(vector_col) > 0) & finite)
                  .select(F.col(id_col).cast("long").alias("id"), row.alias("row"))
                  .groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "vectors")
    asking, given = rows.where("anchor"), rows.drop("anchor")
    blocks = [max(1, math.ceil(side.count() / BLOCK)) for side in (asking, given)]

    def compare(asking: DataFrame) -> DataFrame:
        """Every block of anchors meets every block of vectors, each time in a group of its own."""
        known = "array<struct<other:bigint,score:bigint>>"
        sides = [(asking.select("id", "label", "vector", F.lit(True).alias("asks"), F.col("known").cast(known)), "a", "b"),
                 (given.select("id", "label", "vector", F.lit(False).alias("asks"), F.lit(None).cast(known).alias("known")), "b", "a")]
        count = dict(zip("ab", blocks, strict=True))
        dealt = [side.select(F.struct("*").alias("member"), F.pmod(F.xxhash64("id"), F.lit(count[own])).alias(own))
                 .withColumn(other, F.explode(F.expr(f"sequence(0L, {count[other] - 1}L)"))) for side, own, other in sides]
        met = dealt[0].unionByName(dealt[1]).groupBy("a", "b", F.size("member.vector")).agg(F.collect_list("member").alias("members"))
        return met.select(F.inline(_partners_of(F.col("members"), scale, positives, negatives, share)))

    def top(found: DataFrame, keys: list[str], k: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "other")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    matches = (top(compare(asking.withColumn("known", F.lit(None))), ["anchor"], positives)
               .groupBy("anchor").agg(F.collect_list(F.struct("other", "score")).alias("known")))
    searched = compare(asking.drop("anchor").join(matches, F.col("id") == F.col("anchor")))
    return top(searched, ["anchor", "positive"], negatives).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
        F.col("other").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
