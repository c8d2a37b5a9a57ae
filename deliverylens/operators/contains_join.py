"""Join rows whose text contains a key of another table (substring theta join)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def contains_join(big: DataFrame, text: str, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``big`` paired with every key of ``keys`` that occurs in ``text``.

    One row may match several keys ('PAY' also occurs in 'APAY'); a key that occurs
    twice in a text gives one pair. Each row is spread over its different substrings
    of the keys' lengths, which meet the keys by equality. Rows that repeat stay
    apart, null and empty keys match nothing, and Spark chooses the kind of join by
    the measured size of the key table.
    """
    k = keys.select(F.col(key)).filter(F.col(key).isNotNull() & (F.length(key) > 0)).distinct()
    lengths = k.select(F.collect_set(F.length(key))).scalar()
    spread = big.withColumn("_n", F.explode(lengths)).filter(F.col("_n") <= F.length(text))
    starts = F.sequence(F.lit(1), F.length(text) - F.col("_n") + 1)
    pieces = F.array_distinct(F.transform(starts, lambda i: F.substring(F.col(text), i, F.col("_n"))))
    spread = spread.withColumn("_piece", F.explode(pieces))
    return spread.join(k, spread["_piece"] == k[key]).drop("_piece", "_n")
