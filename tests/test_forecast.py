import datetime as dt
from fractions import Fraction

import numpy as np

from deliverylens.plans import flow


def _week_by_week(backlog, outputs):
    """The same forecast with exact fractions, one week after the other."""
    found, left, weeks = [], {backlog: Fraction(1)} if backlog else {}, 0
    for odds in flow.ODDS:
        while sum(left.values()) > 1 - Fraction(odds, 100):
            weeks, after = weeks + 1, {}
            for open_tickets, chance in left.items():
                for n in outputs:
                    if open_tickets > n:
                        after[open_tickets - n] = after.get(open_tickets - n, 0) + chance / len(outputs)
            left = after
        found.append(weeks)
    return found


def test_weeks_needed_equal_exact_fractions():
    rng = np.random.default_rng(4)
    cases = [(1, [0] * 25 + [1]), (1, [1] * 26), (7, [7]), (8, [7]), (20, [0, 20]), (5, [100, 0, 0]), (0, [3])]
    cases += [(int(rng.integers(1, 40)), rng.integers(0, 6, 8).tolist() + [1]) for _ in range(25)]
    for backlog, outputs in cases:
        assert flow.weeks_needed(backlog, outputs) == _week_by_week(backlog, outputs), (backlog, outputs)
    assert flow.weeks_needed(3, [0] * 26) == [None] * 3
    assert flow.weeks_needed(0, [0] * 26) == [0] * 3


def test_large_backlogs_are_counted_in_lots():
    # A steady output leaves no doubt about the number of weeks.
    for backlog, output in ((10_000_000, 999), (3_000_001, 40_000), (200_000, 1)):
        for weeks in flow.weeks_needed(backlog, [output] * 26):
            assert abs(weeks - backlog / output) <= max(1, 0.05 * backlog / output)


def test_forecast_counts_whole_weeks(spark):
    # Tickets made up for the test; 2026-01-01 is a Thursday, so the last whole week ends on 2025-12-28.
    rows = [("A", 1, dt.datetime(2025, 12, 28, 23)), ("A", 1, dt.datetime(2025, 12, 22)), ("A", 1, dt.datetime(2025, 6, 30)),
            ("A", 1, dt.datetime(2025, 6, 29, 23)), ("A", 1, dt.datetime(2025, 12, 29)), ("A", 0, None), ("A", 0, dt.datetime(2025, 12, 24)),
            ("B", 0, None), ("C", 1, dt.datetime(2025, 12, 1)), (None, 0, None), (None, 1, dt.datetime(2025, 9, 9)), (None, 1, None)]
    tickets = spark.createDataFrame(rows, "ProjectKey string, lead_time_is_final int, ResolutionDate timestamp")
    found = {r[0]: tuple(r)[1:] for r in flow.backlog_forecast(tickets, dt.datetime(2026, 1, 1)).collect()}
    assert found == {"A": (2, 3, *_week_by_week(2, [2, 1] + [0] * 24)), "B": (1, 0, None, None, None), "C": (0, 1, 0, 0, 0),
                     None: (1, 1, *_week_by_week(1, [1] + [0] * 25))}
    assert flow.backlog_forecast(tickets.where("false"), dt.datetime(2026, 1, 1)).count() == 0
