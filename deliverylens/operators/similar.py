"""Pairs of texts within two edits of each other, found by equality instead of comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Edits that are allowed for, and the longest text whose shortened forms are all listed.
EDITS, SHORT = 2, 40


def _without_one(text: Column) -> Column:
    """The text, and all forms of it with one character removed."""
    at = F.sequence(F.lit(1), F.length(text))
    return F.concat(F.array(text), F.when(F.length(text) > 0, F.transform(
        at, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))).otherwise(F.array()))


def _thirds(text: Column, length: Column, shifts: list[int]) -> Column:
    """Thirds of a text as they lie in one of ``length`` characters, also a little to the left or right."""
    def key(third: int, shift: int) -> Column:
        start, stop = F.floor(length * third / 3), F.floor(length * (third + 1) / 3)
        return F.concat_ws(":", length, F.lit(third), F.substring(text, (start + 1 + shift).cast("int"), (stop - start).cast("int")))
    return F.array(*[key(third, shift) for third in range(EDITS + 1) for shift in shifts])


def _keys(text: Column, given: bool) -> Column:
    """Keys of which two texts within two edits share at least one.

    Short texts meet in a form that lacks up to two characters of either. Of a long text's
    thirds, two edits leave one as it is, moved by two characters at most.
    """
    shortened = F.array_distinct(F.flatten(F.transform(_without_one(text), _without_one)))
    if given:
        lengths = F.array(*[F.length(text) + more for more in range(-EDITS, EDITS + 1)])
        thirds = F.flatten(F.transform(lengths, lambda n: _thirds(text, n, list(range(-EDITS, EDITS + 1)))))
    else:
        thirds = _thirds(text, F.length(text), [0])
    # A pair may lie on both sides of the limit.
    none = F.array().cast("array<string>")
    return F.concat(F.when(F.length(text) <= SHORT + EDITS * given, shortened).otherwise(none), F.when(F.length(text) > SHORT - EDITS * given, thirds).otherwise(none))


def similar_texts(asked: DataFrame, given: DataFrame) -> DataFrame:
    """Pairs of ``asked`` and ``given`` with their ``distance``: the characters to insert, delete or replace, two at most.

    ``asked`` and ``given`` name the one text column of each table. Every pair is returned once,
    and nulls are like nothing.
    """
    (a,), (g,) = asked.columns, given.columns
    left = asked.distinct().select(a, F.explode(_keys(F.col(a), False)).alias("key"))
    right = given.distinct().select(g, F.explode(F.array_distinct(_keys(F.col(g), True))).alias("key"))
    return (left.join(right, "key").select(a, g).distinct()
            .withColumn("distance", F.levenshtein(a, g, EDITS)).where("distance >= 0"))
