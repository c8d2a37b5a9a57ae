"""DORA level bucketers, parameterised by a threshold set and a level for null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deliverylens import config


def _bucket(value: Column, bounds, ok, labels, null_level):
    expr = F.lit(labels[3])
    for bound, label in reversed(list(zip(bounds, labels[:3]))):
        expr = F.when(ok(value, F.lit(bound)), F.lit(label)).otherwise(expr)
    return F.when(value.isNull(), F.lit(null_level)).otherwise(expr)


def at_least(value: Column, bounds, labels=config.LEVELS, null_level="Low") -> Column:
    """Higher is better: first bound with value >= bound."""
    return _bucket(value, bounds, lambda v, b: v >= b, labels, null_level)


def at_most(value: Column, bounds, labels=config.LEVELS, null_level="Low") -> Column:
    """Lower is better, inclusive bounds."""
    return _bucket(value, bounds, lambda v, b: v <= b, labels, null_level)


def below(value: Column, bounds, labels=config.LEVELS, null_level="Low") -> Column:
    """Lower is better, strict bounds."""
    return _bucket(value, bounds, lambda v, b: v < b, labels, null_level)


def freq_level(v: Column) -> Column:
    return at_least(v, config.DORA_FREQ_BOUNDS)


def lead_level(v: Column) -> Column:
    return at_most(v, config.DORA_LEAD_BOUNDS)


def cfr_level(v: Column) -> Column:
    return at_most(v, config.DORA_CFR_BOUNDS)


def mttr_level(v: Column) -> Column:
    return at_most(v, config.DORA_MTTR_BOUNDS)


def level_key(level: Column) -> Column:
    """Elite 1, High 2, Medium 3, Low 4."""
    expr = F.lit(None).cast("int")
    for i, name in reversed(list(enumerate(config.LEVELS, start=1))):
        expr = F.when(level == F.lit(name), F.lit(i)).otherwise(expr)
    return expr
