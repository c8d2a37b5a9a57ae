import math
import os

import duckdb
import pytest

from deliverylens import queries as q
from deliverylens.plans.oracles import all_reference_sql

TABLES = ["ci_pipelines", "ci_jobs"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


@pytest.mark.parametrize("name", sorted(all_reference_sql()))
def test_job_matches_reference_sql(spark, data_dir, name):
    sf = os.path.join(data_dir, "sf0.01")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf, t + '.parquet')}')")
    want = con.execute(all_reference_sql()[name]).fetchall()
    cols = [d[0] for d in con.description]
    got = getattr(q, name)(spark, sf).select(*cols).collect()
    assert _rows(got) == _rows(want)
