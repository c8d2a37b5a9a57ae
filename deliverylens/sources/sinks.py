"""Writers: full overwrite, keyed merge (newest load wins), dated snapshots.

A keyed merge never overwrites the table it reads: each merge writes new versions of
the parts it touches and readers take the latest complete ones.
"""

from __future__ import annotations

import math
import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deliverylens.sources.staging import staged

_VERSION = re.compile(r"^v(\d+)-of-(\d+)$")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Full overwrite of one result table as Parquet."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def merge_newest(stored: DataFrame | None, batch: DataFrame, keys: list[str], version: str) -> DataFrame:
    """Union of stored rows and a new batch; per key the row with the largest
    ``version`` wins (ties keep the stored row). Idempotent for a repeated batch."""
    if stored is None:
        return batch
    both = stored.withColumn("_src", F.lit(0)).unionByName(batch.withColumn("_src", F.lit(1)),
                                                          allowMissingColumns=True)
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc(), F.col("_src").asc())
    return both.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r", "_src")


def list_files(spark: SparkSession, path: str, relative_to: str | None = None) -> list[tuple[str, int, int]]:
    """Path, size and time of change of a file, or of all files below a folder, in any store
    that Spark reads. A missing path has none. With ``relative_to`` the paths begin with
    that text, however the store writes them."""
    jvm = spark._jvm
    top = jvm.org.apache.hadoop.fs.Path(path)
    fs = top.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(top):
        return []
    start = fs.makeQualified(jvm.org.apache.hadoop.fs.Path(relative_to)).toString() if relative_to else ""
    out, found = [], fs.listFiles(top, True)
    while found.hasNext():
        f = found.next()
        name = f.getPath().toString()
        out.append((relative_to.rstrip("/") + name[len(start):] if relative_to else name, f.getLen(), f.getModificationTime()))
    return out


class KeyedTable:
    """A table that is brought up to date by key, a part at a time.

    Rows are dealt into parts by a hash of the key columns. An update writes the parts that
    it touches as a new version and leaves the others alone, and readers take the latest
    complete version of each part; no file is changed while it may be read. The number of
    parts follows the table's size, so a small update rewrites a small share of a large
    table. A table that has outgrown its parts is dealt into more of them.
    """

    #: Rows that a part should hold.
    ROWS = 100_000

    def __init__(self, spark: SparkSession, path: str, *keys: str):
        self.spark, self.path, self.keys = spark, path.rstrip("/"), list(keys)

    def _latest(self) -> tuple[int, int, dict[int, str]]:
        """Number of parts, last version (0 if there is none yet), and the folder of each part that has rows."""
        files = [name[len(self.path) + 1:].split("/") for name, _, _ in list_files(self.spark, self.path, relative_to=self.path)]
        complete = {name[0] for name in files if name[1:] == ["_SUCCESS"] and _VERSION.match(name[0])}
        versions = sorted((int(v), int(n), f"v{v}-of-{n}") for v, n in (_VERSION.match(name).groups() for name in complete))
        started = max((int(m[1]) for name in files if (m := _VERSION.match(name[0]))), default=0)
        if not versions:
            return 0, started, {}
        of = versions[-1][1]
        written: dict[str, set[int]] = {}
        for name in files:
            if name[1].startswith("_part="):
                written.setdefault(name[0], set()).add(int(name[1].removeprefix("_part=")))
        # Versions with another number of parts are older than the last deal.
        return of, started, {part: f"{self.path}/{name}/_part={part}" for _, n, name in versions if n == of for part in written.get(name, ())}

    def _part(self, of: int) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(of)).cast("int")

    def _touched(self, rows: DataFrame, of: int) -> set[int]:
        return {r[0] for r in rows.select(self._part(of)).distinct().collect()}

    def read(self, near: DataFrame | None = None) -> DataFrame | None:
        """The table, or only the parts that may hold keys of ``near``; nothing if there are no rows yet."""
        of, _, folders = self._latest()
        if near is not None and folders:
            folders = {part: folders[part] for part in self._touched(near, of) & folders.keys()}
        return self.spark.read.parquet(*folders.values()) if folders else None

    def update(self, batch: DataFrame, merge) -> DataFrame:
        """Replace the parts that ``batch`` touches by ``merge(stored rows or None, batch)``.

        ``merge`` keeps a row for every key; an empty batch changes nothing. The batch is
        written to shared storage first, and returned as read from there."""
        batch = staged(batch, "batch")
        new = batch.count()
        if not new:
            return batch
        of, started, _ = self._latest()
        stored = self.read()
        rows = new + (stored.count() if stored else 0)
        if rows > 2 * self.ROWS * of:
            of = 1 << math.ceil(math.log2(max(1, rows / self.ROWS)))
        else:
            stored = self.read(near=batch)
        merged = merge(stored, batch).withColumn("_part", self._part(of))
        # Spark joins small parts in one task, and has several tasks write a very large one.
        merged.hint("rebalance", "_part").write.partitionBy("_part").parquet(f"{self.path}/v{started + 1:06d}-of-{of}")
        return batch


def replace_rows(keys: list[str]):
    """A merge for ``KeyedTable.update``: a new row takes the place of stored rows with its key."""
    def merge(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
        if stored is None:
            return batch
        new = batch.select(*[F.col(k).alias(f"_{k}") for k in keys]).distinct()
        same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
        return stored.join(new, same, "left_anti").unionByName(batch)
    return merge


def upsert_table(spark: SparkSession, path: str, batch: DataFrame, keys: list[str], version: str) -> DataFrame:
    """Merge ``batch`` into the table at ``path``: per key the row with the largest ``version`` stays."""
    table = KeyedTable(spark, path, *keys)
    table.update(batch, lambda stored, new: merge_newest(stored, new, keys, version))
    found = table.read()
    return batch if found is None else found


def append_snapshot(df: DataFrame, path: str, date_col: str = "snapshot_date") -> None:
    """Append a dated snapshot; re-loading a date replaces only that date."""
    spark = df.sparkSession
    prev = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.write.mode("overwrite").partitionBy(date_col).parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", prev)


def align_to(df: DataFrame, target: list[tuple[str, str]]) -> DataFrame:
    """Keep the target columns in order; a column missing from ``df`` is added empty."""
    return df.select(*[(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in target])
