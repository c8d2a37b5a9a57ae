"""Delimited text extracts with one record a line, as databases dump them.

Fields are separated by tabs. A backslash marks a line break, a tab or another backslash inside a
field, and ``\\N`` stands for null. As no record spans lines, Spark splits large files
among tasks. Records with a wrong number of fields are kept apart with their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.sources.sinks import write_table

NULL = "\\N"
_ESCAPES = {"\n": "\\n", "\r": "\\r", "\t": "\\t"}


def field(value: Column) -> Column:
    """A value as it stands in a record."""
    text = F.replace(value.cast("string"), F.lit("\\"), F.lit("\\\\"))
    for plain, escaped in _ESCAPES.items():
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return F.coalesce(text, F.lit(NULL))


def value(field: Column) -> Column:
    """The value that a field of a record stands for."""
    def plain(part: Column) -> Column:
        for char, escaped in _ESCAPES.items():
            part = F.replace(part, F.lit(escaped), F.lit(char))
        return part
    # Pairs of backslashes first, so that none of them is taken for the mark of what follows.
    return F.when(field != NULL, F.array_join(F.transform(F.split(field, r"\\\\"), plain), "\\"))


def record(*columns: str) -> Column:
    """The named columns of a row as a record."""
    return F.concat_ws("\t", *[field(F.col(c)) for c in columns])


def read_records(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """All records of the files at ``path``: text columns, ``problem`` and ``raw``.

    ``problem`` is null for a good record, whose ``raw`` text is null too. Of a damaged record
    only the first column is read. Lines that repeat the header are skipped.
    """
    lines = spark.read.option("lineSep", "\n").text(path).where(F.col("value") != "\t".join(columns))
    split = lines.select("value", F.split("value", "\t", -1).alias("fields"))
    problem = F.when(F.size("fields") < len(columns), "too few fields").when(F.size("fields") > len(columns), "too many fields")
    checked = split.withColumn("problem", problem)
    good = F.col("problem").isNull()
    return checked.select(
        value(F.col("fields")[0]).alias(columns[0]), *[F.when(good, value(F.get("fields", F.lit(i)))).alias(c) for i, c in enumerate(columns) if i],
        "problem", F.when(~good, F.col("value")).alias("raw"))


def load_records(spark: SparkSession, path: str, columns: list[str], folder: str) -> DataFrame:
    """Write the good records of an extract to the table ``records`` below ``folder``, and the damaged ones to ``damaged``.

    Returns both together, as read back. Their numbers add up to the extract's records.
    """
    found = read_records(spark, path, columns)
    write_table(found.where("problem is null").select(*columns), f"{folder}/records")
    write_table(found.where("problem is not null").select(columns[0], "problem", "raw"), f"{folder}/damaged")
    return spark.read.schema(found.schema).parquet(f"{folder}/records").unionByName(
        spark.read.parquet(f"{folder}/damaged"), allowMissingColumns=True).select(*columns, "problem")
