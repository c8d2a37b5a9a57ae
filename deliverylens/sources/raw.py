"""Readers of the raw extracts (Parquet or CSV with header), always with a schema."""

from __future__ import annotations

import os
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from deliverylens.sources.schemas import RAW_SCHEMAS
from deliverylens.sources.sinks import list_files


def raw_path(root: str, table: str, fmt: str = "parquet") -> str:
    return os.path.join(root, f"{table}.{fmt}")


def read_raw(spark: SparkSession, root: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw extract with its explicit schema.

    Parquet keeps predicate pushdown and column pruning; CSV exports (strings with a
    header, multi-line values quoted) are read with the same schema.
    """
    schema = RAW_SCHEMAS[table]
    path = raw_path(root, table, fmt)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return (spark.read.schema(schema).option("header", True)
                .option("multiLine", True).option("escape", '"').csv(path))
    raise ValueError(f"unsupported raw format: {fmt}")


#: Without this extract there is nothing to analyse; any other may be missing.
REQUIRED = "ticket_history"


class RawTables:
    """Lazy access to the raw extracts under one folder.

    An extract that doesn't exist, or is named in ``absent``, counts as one without rows.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet", absent: Collection[str] = ()):
        self.spark, self.root, self.fmt, self.absent = spark, root, fmt, absent
        self._cache: dict[str, DataFrame] = {}

    def has(self, table: str) -> bool:
        return table not in self.absent and bool(list_files(self.spark, raw_path(self.root, table, self.fmt)))

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._cache:
            there = table == REQUIRED or self.has(table)
            self._cache[table] = (read_raw(self.spark, self.root, table, self.fmt) if there
                                  else self.spark.createDataFrame([], RAW_SCHEMAS[table]))
        return self._cache[table]

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_") or table not in RAW_SCHEMAS:
            raise AttributeError(table)
        return self[table]
