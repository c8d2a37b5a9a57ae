"""Cut a corpus into shards that all hold the same mixture of sources.

Rows are shuffled by a seeded hash and ranked within their source. A row's rank
divided by the size of its source says how far through the source it stands; in the
order of that fraction the sources are interleaved in proportion, so every contiguous
cut holds each source in its global share.

Ranks over a whole source, and over the whole table, are built from ranks inside
hash or fraction buckets plus the number of rows in earlier buckets. No task ever
holds a whole source, however large it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 14
BUCKETS = 1 << BUCKET_BITS


def _unit(hashed: Column) -> Column:
    """A hash as a number from 0 to just under 1."""
    return F.shiftrightunsigned(hashed, 12) / F.lit(float(1 << 52))


def _rank_in_source(rows: DataFrame, keys: DataFrame, ties: list[Column]) -> DataFrame:
    """Add ``_rank`` (from 0, by hash) and ``_of`` (rows of the source)."""
    before = Window.partitionBy("_src").orderBy("_hb").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (
        keys.groupBy("_src", "_hb").agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .withColumn("_of", F.sum("_n").over(Window.partitionBy("_src")))
        .select(F.col("_src").alias("_s"), F.col("_hb").alias("_b"), "_before", "_of")
    )
    inside = Window.partitionBy("_src", "_hb").orderBy("_h", *ties)
    return (
        rows.withColumn("_in", F.row_number().over(inside) - 1)
        .join(sizes, F.col("_src").eqNullSafe(F.col("_s")) & (F.col("_hb") == F.col("_b")))
        .withColumn("_rank", F.col("_before") + F.col("_in"))
        .drop("_s", "_b", "_before", "_in")
    )


def interleave(df: DataFrame, id_col: str = "doc_id", source_col: str = "source", shards: int = 8,
               seed: int = 20_240_501) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (place in the shard, from 0).

    Shard sizes differ by one row at most, and each source's rows are spread evenly
    over the shards. The result depends on the rows and the seed only.

    Rows without a source form a source of their own. Rows that are equal in every
    column are interchangeable. Columns named ``shard`` or ``slot`` are replaced. An
    empty table gives an empty result. Keep wide columns such as the text out of
    ``df`` and join them back by id where they are needed: all columns are shuffled.
    """
    rows = df.drop("shard", "slot")
    ties = [F.col(f"row.`{c}`") for c, kind in rows.dtypes if "map<" not in kind and "variant" not in kind]

    def keyed(columns: list[str]) -> DataFrame:
        """Those columns packed into ``row``, so that no name of theirs meets one made here."""
        packed = rows.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"),
                             F.xxhash64(F.lit(seed), F.col(id_col), F.col(source_col)).alias("_h"), F.col(source_col).alias("_src"))
        return packed.withColumn("_hb", F.shiftrightunsigned("_h", 64 - BUCKET_BITS))

    ranked = _rank_in_source(keyed(rows.columns), keyed([id_col, source_col]), ties)
    # One offset a source keeps sources of a single row from all standing at the same fraction.
    offset = _unit(F.xxhash64(F.lit(seed + 1), F.col("_src")))
    ranked = (ranked.withColumn("_at", (F.col("_rank") + offset) / F.col("_of"))
              .withColumn("_ab", F.least(F.floor(F.col("_at") * BUCKETS), F.lit(BUCKETS - 1))))

    everything = Window.partitionBy(F.lit(0))
    earlier = everything.orderBy("_ab").rowsBetween(Window.unboundedPreceding, -1)
    # At most one row a bucket, so it always fits a broadcast.
    starts = (
        ranked.groupBy("_ab").agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_start", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
        .withColumn("_total", F.sum("_n").over(everything))
        .drop("_n")
    )
    inside = Window.partitionBy("_ab").orderBy("_at", "_src", "_rank")
    return (
        ranked.withColumn("_in", F.row_number().over(inside) - 1)
        .join(F.broadcast(starts), "_ab")
        .withColumn("_place", F.col("_start") + F.col("_in"))
        # Whole-number division: exact at every table size.
        .withColumn("shard", F.expr(f"cast((_place * {shards}) div _total as int)"))
        .withColumn("slot", F.expr(f"_place - (shard * _total + {shards - 1}) div {shards}"))
        .select("row.*", "shard", "slot")
    )
