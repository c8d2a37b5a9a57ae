"""Reusable DataFrame operators: ordered de-duplication, window counts over
time intervals, substring joins, successor pairs, quantiles, paging, dense grids
and keyed merges."""
