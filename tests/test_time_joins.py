import datetime as dt
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from deliverylens.operators.asof import latest_before
from deliverylens.plans import dora, ranges, warehouse
from deliverylens.streaming import tables as streams

START = dt.datetime(2025, 3, 1)


def _time(rng, days=6):
    return START + dt.timedelta(minutes=30 * rng.randrange(48 * days))


def test_latest_state_equals_a_search_of_all(spark):
    rng = random.Random(2)
    # Half of all rows have one key; times tie often.
    keys = ["hot"] * 5 + ["a", "b", "c", None]
    states = [(rng.choice(keys[:-3] + [None]), _time(rng) if rng.random() < 0.9 else None, rng.choice("xyz")) for _ in range(300)]
    points = [(i, rng.choice(keys), _time(rng) if rng.random() < 0.9 else None, "own") for i in range(400)]
    got = latest_before(spark.createDataFrame(points, "id int, k string, at timestamp, state_of string").repartition(3),
                        spark.createDataFrame(states, "k string, since timestamp, name string"), "k", "at", "since", ["name"]).collect()
    assert len(got) == len(points)
    for r in got:
        own = [(t, name) for k, t, name in states if k is not None and k == r.k and t]
        best = max((s for s in own if r.at and s[0] <= r.at), default=None)
        assert (r.state and tuple(r.state)) == best and r.state_of == "own"
        assert r.has_states == bool(own and r.at)


def test_no_states_and_no_points(spark):
    points, states = spark.createDataFrame([(1, "a", START)], "id int, k string, at timestamp"), spark.createDataFrame([], "k string, since timestamp")
    (only,) = latest_before(points, states, "k", "at", "since", []).collect()
    assert only.state is None and only.has_states is False
    assert latest_before(points.limit(0), states, "k", "at", "since", []).collect() == []


def test_rolling_measures_equal_each_window_alone(spark):
    rng = random.Random(5)
    day = dt.timedelta(days=1)
    runs = [(i, START + rng.randrange(24 * 90) * day / 24, rng.choice(["success", "failed", "running"]), rng.random() < 0.4, f"feat/{rng.choice(['PAY', 'APAY', 'LAKE'])}-1")
            for i in range(250)]
    tickets = [(rng.choice(["PAY", "APAY", "LAKE", None]), rng.choice([0, 1]), rng.choice([None, START + rng.randrange(90) * day]), rng.choice([None, 5.0, 7.5, 80.0]))
               for _ in range(120)]
    runs_df = spark.createDataFrame(runs, "pipeline_id long, created_at timestamp, status string, is_production boolean, ref string")
    features = spark.createDataFrame(tickets, "ProjectKey string, lead_time_is_final int, ResolutionDate timestamp, lead_time_hours double")
    projects = spark.createDataFrame([("PAY",), ("APAY",), ("LAKE",), ("NEW",)], "project_code string")
    first, last = (START + 20 * day).date(), (START + 100 * day).date()
    recovered = [(r.ProjectKey, r.failed_at, r.recovery_hours) for r in dora.project_ci_recovery(features, runs_df).collect()]
    got = dora.rolling_project_dora(features, runs_df, projects, first, last, days=10).collect()
    assert len(got) == 4 * 81

    def mean(values):
        return pytest.approx(sum(values) / len(values)) if values else None
    for r in got:
        def inside(time, r=r):
            return time is not None and r.day - 9 * day <= time.date() <= r.day
        own = [x for x in runs if r.project_code in x[4] and inside(x[1])]
        deployed = sum(x[3] for x in own)
        assert (r.pipelines, r.deployments, r.deploy_freq_per_week) == (len(own), deployed, pytest.approx(deployed * 0.7))
        assert r.cfr_pct == mean([100 * (x[2] == "failed") for x in own])
        assert r.lead_time_hours == mean([x[3] for x in tickets if x[0] == r.project_code and x[1] and inside(x[2]) and x[3] is not None])
        assert r.mttr_hours == mean([x[2] for x in recovered if x[0] == r.project_code and inside(x[1])])


def test_sketches_stay_within_their_error(spark):
    rng = random.Random(6)
    days = [dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in range(40)]
    commits = [(1, int(f"{rng.choice(days):%Y%m%d}"), rng.choice([None, *[f"p{i}" for i in range(900)]])) for _ in range(4_000)]
    tickets = [("PAY", dt.datetime.combine(rng.choice(days), dt.time(5)), rng.choice([None, round(rng.expovariate(0.01), 1)])) for _ in range(3_000)]
    daily = ranges.daily_summaries(
        spark.createDataFrame(commits, "project_key int, date_key int, canonical_email string"),
        spark.createDataFrame(tickets, "ProjectKey string, Created timestamp, lead_time_hours double"),
        spark.createDataFrame([(1, "PAY"), (2, "OPS")], "project_key int, project_code string"))
    asked = [("PAY", a, b) for a in days[::9] for b in days[::7]] + [("OPS", days[0], days[1]), ("PAY", days[0], days[-1])]
    got = {(r.project_code, r.date_from, r.date_to): r for r in ranges.over_ranges(
        daily, spark.createDataFrame(asked + asked[:3], "project_code string, date_from date, date_to date")).collect()}
    assert got.keys() == set(asked)
    for (code, first, last), r in got.items():
        own = [e for _, d, e in commits if code == "PAY" and int(f"{first:%Y%m%d}") <= d <= int(f"{last:%Y%m%d}")]
        leads = sorted(h for _, t, h in tickets if code == "PAY" and first <= t.date() <= last and h is not None)
        people = len(set(own) - {None})
        assert (r.commits, r.tickets) == (len(own), len(leads)) and abs(r.people - people) <= max(1, 0.05 * people)
        for q, value in ((0.5, r.lead_p50), (0.9, r.lead_p90)):
            assert (value is None) == (not leads)
            if leads:
                assert bisect_left(leads, value) <= (q + 0.02) * len(leads) and bisect_right(leads, value) >= (q - 0.02) * len(leads)


def test_every_total_equals_its_own_grouping(spark):
    rng = random.Random(7)
    tickets = [(i, rng.choice([1, 2, 3, None]), rng.choice([1, 2, 3, 4, None]), rng.choice([20250105, 20250120, 20250210, None]), rng.randrange(2), rng.choice([None, 8.0, 9.0]))
               for i in range(200)]
    projects, people = {1: ("D", "PAY"), 2: ("D", "OPS"), 3: (None, "KYC")}, {1: "Blue", 2: "Blue", 3: "Red", 4: None}
    got = warehouse.delivery_totals(
        spark.createDataFrame(tickets, "TicketKey int, project_key int, assignee_key int, created_date_key int, is_delayed int, lead_time_hours double"),
        spark.createDataFrame([(k, *v) for k, v in projects.items()], "project_key int, domain string, project_code string"),
        spark.createDataFrame(list(people.items()), "assignee_key int, team string")).collect()
    want = defaultdict(list)
    for t in tickets:
        domain, code = projects.get(t[1], (None, None))
        values = {"domain": domain, "project_code": code, "team": people.get(t[2]), "month_start": t[3] and dt.date(2025, t[3] // 100 % 100, 1)}
        for level, columns in warehouse.TOTAL_LEVELS.items():
            want[(level, *[values[c] if c in columns else None for c in values])].append(t)
    assert len(got) == len(want)
    for r in got:
        own = want[tuple(r)[:5]]
        leads = [t[5] for t in own if t[5] is not None]
        assert (r.tickets, r.delayed, r.people) == (len(own), sum(t[4] for t in own), len({t[2] for t in own} - {None}))
        assert r.mean_lead_hours == (pytest.approx(sum(leads) / len(leads)) if leads else None)


def test_sessions_of_late_events_after_a_restart(spark, tmp_path):
    rng = random.Random(8)
    schema = "event_id long, ts timestamp_ntz, user_id long, event_type string"
    events = [(rng.randrange(250), _time(rng, 20) if rng.random() < 0.95 else None, rng.choice([1, 1, 1, 2, 3, None]), rng.choice(["purchase", "view", None]))
              for _ in range(300)]

    def stream():
        return streams.event_sessions(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "progress"), max_files=1)
    # Nothing is in order, so each later file holds late events.
    for part in (events[:100], events[100:180], events[180:]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        got = {tuple(r) for r in stream().select("user_id", "session_start", "session_end", "events", "purchases").collect()}
    want = set()
    for user in (1, 2, 3):
        session = []
        for event in [*sorted((e for e in events if e[2] == user and e[1]), key=lambda e: e[1]), (None, dt.datetime.max, None, None)]:
            if session and event[1] - session[-1][1] >= dt.timedelta(hours=4):
                want.add((user, session[0][1], session[-1][1], len({e[0] for e in session}), len({e[0] for e in session if e[3] == "purchase"})))
                session = []
            session.append(event)
    assert got == want
