"""Tables written to shared storage in the middle of a job.

A written table cuts the lineage: when an executor is lost, later steps read the
files again instead of repeating the work that led to them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from deliverylens.session import checkpoint_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder path of its own for this run, below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and return the table read back."""
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
