"""Dashboard queries over the feature table, the cleaned tables and the warehouse.

Parameters become column predicates; fallbacks (all teams when a team has no
ticket, global failures when a project has none) are chosen inside the plan with
a scalar subquery, never by collecting rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from deliverylens import config
from deliverylens.functions import levels
from deliverylens.functions.numeric import count_if, pct, rnd, share_pct
from deliverylens.functions.periods import iso_week_label, month_start, week_start
from deliverylens.functions.text import norm_email
from deliverylens.operators.paging import page, top_k
from deliverylens.operators.stats import continuous_percentile

DEPLOYED = "To Be Deployed"
FINAL = list(config.FINAL_STATUSES)


def _date(d) -> Column:
    return F.to_date(F.lit(d.isoformat() if isinstance(d, (dt.date, dt.datetime)) else str(d)))


def _as_of_date(as_of) -> dt.date:
    a = as_of or config.DEFAULT_AS_OF
    return a.date() if isinstance(a, dt.datetime) else (a if isinstance(a, dt.date) else dt.date.fromisoformat(str(a)[:10]))


def _six_months_before(as_of) -> tuple[dt.date, dt.date]:
    """[first day six months before as_of, day before as_of]."""
    end = _as_of_date(as_of)
    y, m = end.year, end.month - 6
    while m <= 0:
        y, m = y - 1, m + 12
    return dt.date(y, m, 1), end - dt.timedelta(days=1)


def _month_list(spark, first: dt.date, last: dt.date) -> DataFrame:
    return spark.range(1).select(F.explode(F.expr(
        f"sequence(DATE'{first.replace(day=1).isoformat()}', DATE'{last.isoformat()}', INTERVAL 1 MONTH)"))
        .alias("month_start"))


def _contains_ci(col: str, text: str | None) -> Column:
    return F.lit(True) if text is None else F.lower(F.col(col)).contains(text.lower())


# Paged lists
def status_history_page(history: DataFrame, project="PAY", assignee="ka", status=None,
                        limit=50, offset=100) -> DataFrame:
    df = history
    if project is not None:
        df = df.filter(F.col("ProjectKey") == project)
    df = df.filter(_contains_ci("Assignee", assignee))
    if status is not None:
        df = df.filter(F.col("Status") == status)
    df = df.select("TicketKey", "Status", "Assignee", "StatusEntryDate", "StatusExitDate", "TimeInStatusHours")
    order = [F.col("StatusEntryDate").desc_nulls_last(), F.col("TicketKey").asc(), F.col("Status").asc(),
             F.col("Assignee").asc_nulls_last(), F.col("StatusExitDate").asc_nulls_last(),
             F.col("TimeInStatusHours").asc_nulls_last()]
    return page(df, order, limit, offset)


def commit_page(commits: DataFrame, key=None, author="a", linked_only=True, limit=50, offset=0) -> DataFrame:
    df = commits
    if key is not None:
        df = df.filter(F.col("TicketKey") == key)
    df = df.filter(_contains_ci("author", author))
    if linked_only:
        df = df.filter(F.col("TicketKey").isNotNull())
    df = df.select("sha", "author", "email", "date", "title", "TicketKey")
    return page(df, [F.col("date").desc(), F.col("sha").asc()], limit, offset)


def ci_run_page(runs: DataFrame, status="failed", production_only=True, limit=50, offset=50) -> DataFrame:
    df = runs
    if status is not None:
        df = df.filter(F.col("status") == status)
    if production_only:
        df = df.filter(F.col("is_production"))
    df = df.select("pipeline_id", "status", "ref", "created_at", "duration_minutes", "is_production")
    return page(df, [F.col("created_at").desc(), F.col("pipeline_id").desc()], limit, offset)


def ticket_page(features: DataFrame, project=None, risk_level="High", assignee=None, delayed=1,
                blocked=None, limit=25, offset=0) -> DataFrame:
    df = features
    if project is not None:
        df = df.filter(F.col("ProjectKey") == project)
    if risk_level is not None:
        df = df.filter(F.col("risk_level") == risk_level)
    df = df.filter(_contains_ci("Assignee", assignee))
    if delayed is not None:
        df = df.filter(F.col("is_delayed") == delayed)
    if blocked is not None:
        df = df.filter(F.col("was_blocked") == blocked)
    df = df.select("TicketKey", "ProjectKey", "Assignee", "CurrentStatus", "risk_score", "risk_level",
                   "lead_time_hours", "is_delayed", "was_blocked")
    order = [F.col("risk_score").desc(), F.col("lead_time_hours").desc_nulls_last(), F.col("TicketKey").asc()]
    return page(df, order, limit, offset)


def ticket_detail(features: DataFrame, key=" pay-12 ") -> DataFrame:
    return features.filter(F.col("TicketKey") == F.upper(F.trim(F.lit(key)))).select(
        "TicketKey", "ProjectKey", "CurrentStatus", "Assignee", "lead_time_hours", "cycle_time_hours",
        "nb_commits", "nb_mrs", "risk_score")


# CI summaries
def ci_status_summary(runs: DataFrame) -> DataFrame:
    return runs.groupBy("status").agg(F.count(F.lit(1)).alias("count"),
                                      count_if(F.col("is_production")).alias("production"),
                                      rnd(F.avg("duration_minutes")).alias("avg_duration"))


def top_failing_jobs(jobs: DataFrame, k=10) -> DataFrame:
    g = jobs.filter(F.col("status") == "failed").groupBy("name").agg(
        F.count(F.lit(1)).alias("failures"), rnd(F.avg("duration_minutes")).alias("avg_duration"))
    return top_k(g, [F.col("failures").desc(), F.col("name").asc()], k).select(
        F.col("rank").cast("int"), "name", "failures", "avg_duration")


def weekly_failure_rate(runs: DataFrame, weeks=12) -> DataFrame:
    g = runs.groupBy(week_start("created_at").alias("week_start")).agg(
        F.count(F.lit(1)).alias("total"), count_if(F.col("status") == "failed").alias("failed"),
        share_pct(F.col("status") == "failed", 2).alias("failure_rate"))
    return g.orderBy(F.col("week_start").desc()).limit(weeks)


def project_failing_jobs(jobs: DataFrame, runs: DataFrame, project="RISK", k=8) -> DataFrame:
    failed = jobs.filter(F.col("status") == "failed").select("pipeline_id", "name")
    code = F.upper(F.trim(F.lit(project)))
    proj = failed.join(runs.select("pipeline_id", "ref"), "pipeline_id").filter(F.upper("ref").contains(code))
    has_project = proj.select(F.count(F.lit(1)) > 0).scalar()
    rows = (proj.select("name", F.lit("project").alias("scope"))
            .unionByName(failed.select("name", F.lit("global").alias("scope")))
            .filter(F.col("scope") == F.when(has_project, "project").otherwise("global")))
    g = rows.groupBy("name", "scope").agg(F.count(F.lit(1)).alias("failures"))
    return top_k(g, [F.col("failures").desc(), F.col("name").asc()], k).select(
        F.col("rank").cast("int"), "name", "failures", "scope")


# Ticket statistics
def project_ticket_stats(features: DataFrame) -> DataFrame:
    return features.groupBy("ProjectKey").agg(
        F.count(F.lit(1)).alias("total"), count_if(F.col("is_delayed") == 1).alias("delayed"),
        count_if(F.col("was_blocked") == 1).alias("blocked"), count_if(F.col("is_bug") == 1).alias("bugs"),
        count_if(F.col("risk_level") == "High").alias("high_risk"), rnd(F.avg("lead_time_hours")).alias("avg_lead"),
        F.max("lead_time_hours").alias("max_lead"), rnd(F.avg("risk_score")).alias("avg_risk"))


def assignee_table(assignee_metrics: DataFrame, sort="on_time_rate", direction="desc") -> DataFrame:
    allowed = ["nb_tickets_assigned", "nb_tickets_deployed_person", "avg_lead_time_person", "on_time_rate",
               "completion"]
    col = sort if sort in allowed else "nb_tickets_assigned"
    df = assignee_metrics.withColumn(
        "completion", pct(F.col("nb_tickets_deployed_person").cast("double"), F.col("nb_tickets_assigned"), 1))
    key = F.col(col).asc_nulls_last() if direction == "asc" else F.col(col).desc_nulls_last()
    from pyspark.sql import Window
    # One row per assignee: a single ordered numbering of a small table.
    return df.withColumn("rank", F.row_number().over(Window.orderBy(key, F.col("Assignee").asc_nulls_last()))
                         .cast("int")).select("rank", "Assignee", "nb_tickets_assigned",
                                              "nb_tickets_deployed_person", "avg_lead_time_person",
                                              "on_time_rate", "completion")


def lead_time_percentiles(features: DataFrame) -> DataFrame:
    return features.filter(F.col("lead_time_hours").isNotNull()).groupBy("ProjectKey").agg(
        F.count(F.lit(1)).alias("n"), rnd(F.min("lead_time_hours")).alias("min"),
        rnd(continuous_percentile("lead_time_hours", 0.25)).alias("p25"),
        rnd(continuous_percentile("lead_time_hours", 0.5)).alias("p50"),
        rnd(continuous_percentile("lead_time_hours", 0.75)).alias("p75"),
        rnd(F.max("lead_time_hours")).alias("max"), rnd(F.avg("lead_time_hours")).alias("mean"))


def risk_distribution(features: DataFrame) -> DataFrame:
    return features.groupBy("ProjectKey", "risk_level").agg(F.count(F.lit(1)).alias("tickets"))


def project_monthly_activity(features: DataFrame) -> DataFrame:
    return features.filter(F.col("month_year").isNotNull()).groupBy("ProjectKey", "month_year").agg(
        F.count(F.lit(1)).alias("tickets"), count_if(F.col("CurrentStatus") == DEPLOYED).alias("deployed"),
        count_if(F.col("is_delayed") == 1).alias("delayed"), rnd(F.avg("lead_time_hours")).alias("avg_lead"))


def top_blocked_tickets(features: DataFrame, limit=20) -> DataFrame:
    n = max(0, min(int(limit), 50))
    df = features.filter(F.col("time_blocked_hours") > 0)
    return top_k(df, [F.col("time_blocked_hours").desc(), F.col("TicketKey").asc()], n).select(
        F.col("rank").cast("int"), "TicketKey", "ProjectKey", "Assignee", "CurrentStatus", "time_blocked_hours")


def date_range(features: DataFrame, as_of=None) -> DataFrame:
    return features.agg(
        F.min(F.to_date("Created")).alias("min_date"),
        F.least(F.greatest(F.max(F.to_date("Created")), F.max(F.to_date("ResolutionDate"))),
                _date(_as_of_date(as_of))).alias("max_date"))


def on_time_gauge(features: DataFrame) -> DataFrame:
    r = features.filter(F.col("ResolutionDate").isNotNull())
    return r.agg(F.count(F.lit(1)).alias("resolved"),
                 F.coalesce(count_if(F.col("is_delayed") == 0), F.lit(0)).cast("long").alias("on_time")).select(
        "resolved", "on_time", pct(F.col("on_time").cast("double"), F.col("resolved"), 1).alias("on_time_pct"))


def planned_effort(features: DataFrame) -> DataFrame:
    g = features.groupBy("ProjectKey").agg(F.count(F.lit(1)).alias("tickets"),
                                           F.coalesce(F.avg("lead_time_hours"), F.lit(0.0)).alias("_lead"))
    return g.select("ProjectKey", "tickets", rnd(F.col("_lead")).alias("avg_lead"),
                    rnd(F.col("tickets") * F.col("_lead") / 8.0, 1).alias("planned_days"))


# Windows of months
def created_resolved_by_month(features: DataFrame, date_from=None, date_to=None, as_of=None) -> DataFrame:
    first, last = (date_from, date_to) if date_from and date_to else _six_months_before(as_of)
    months = _month_list(features.sparkSession, first, last)
    c = features.filter(F.col("Created").isNotNull()).groupBy(month_start("Created").alias("month_start")) \
        .agg(F.count(F.lit(1)).alias("created"))
    r = features.filter(F.col("ResolutionDate").isNotNull()) \
        .groupBy(month_start("ResolutionDate").alias("month_start")).agg(F.count(F.lit(1)).alias("resolved"))
    return (months.join(c, "month_start", "left").join(r, "month_start", "left")
            .select("month_start", F.coalesce("created", F.lit(0)).cast("long").alias("created"),
                    F.coalesce("resolved", F.lit(0)).cast("long").alias("resolved")))


def _monthly_trend(tickets: DataFrame, first: dt.date, last: dt.date, with_on_time: bool) -> DataFrame:
    months = _month_list(tickets.sparkSession, first, last)
    c = tickets.filter(F.col("Created").isNotNull()).groupBy(month_start("Created").alias("month_start")) \
        .agg(F.count(F.lit(1)).alias("created"))
    r = (tickets.filter(F.col("ResolutionDate").isNotNull())
         .groupBy(month_start("ResolutionDate").alias("month_start"))
         .agg(F.count(F.lit(1)).alias("resolved"), count_if(F.col("is_delayed") == 0).alias("_ontime"),
              count_if(F.col("is_delayed") == 1).alias("delayed")))
    df = months.join(c, "month_start", "left").join(r, "month_start", "left")
    df = df.withColumns({x: F.coalesce(x, F.lit(0)).cast("long") for x in ["created", "resolved", "delayed"]})
    if with_on_time:
        return df.select("month_start", "created", "resolved",
                         pct(F.col("_ontime").cast("double"), F.col("resolved"), 1).alias("on_time_pct"))
    return df.select("month_start", "created", "resolved", "delayed")


def project_monthly_trend(features: DataFrame, project="CRM", as_of=None) -> DataFrame:
    first, last = _six_months_before(as_of)
    return _monthly_trend(features.filter(F.col("ProjectKey") == project), first, last, True)


# Weekly snapshot views
def dashboard_kpis(snapshot: DataFrame, features: DataFrame, date_from=dt.date(2025, 1, 1),
                   date_to=dt.date(2025, 6, 30)) -> DataFrame:
    spark = features.sparkSession
    if date_from is not None and date_to is not None:
        s = snapshot.filter(F.col("week_start").between(_date(date_from), _date(date_to)))
        k = s.agg(rnd(F.avg("deploy_freq_per_week")).alias("deploy_freq"), rnd(F.avg("cfr_pct")).alias("cfr_pct"),
                  rnd(F.avg("lead_time_global_hours")).alias("lead_time_hours"),
                  F.count(F.lit(1)).alias("weeks"))
        t = features.filter(F.to_date("Created").between(_date(date_from), _date(date_to)))
    else:
        k = snapshot.orderBy(F.col("week_start").desc()).limit(1).select(
            rnd("deploy_freq_per_week").alias("deploy_freq"), rnd("cfr_pct").alias("cfr_pct"),
            rnd("lead_time_global_hours").alias("lead_time_hours"), F.lit(1).cast("long").alias("weeks"))
        t = features
    tt = t.agg(F.count(F.lit(1)).alias("total_tickets"),
               F.coalesce(count_if(F.col("is_delayed") == 1), F.lit(0)).cast("long").alias("delayed_tickets"))
    return spark.range(1).select(
        k.select("deploy_freq").scalar().alias("deploy_freq"), k.select("cfr_pct").scalar().alias("cfr_pct"),
        k.select("lead_time_hours").scalar().alias("lead_time_hours"),
        F.coalesce(k.select("weeks").scalar(), F.lit(0)).cast("long").alias("weeks"),
        tt.select("total_tickets").scalar().alias("total_tickets"),
        tt.select("delayed_tickets").scalar().alias("delayed_tickets"))


def weekly_dora_series(snapshot: DataFrame, date_from=None, date_to=None, as_of=None, max_weeks=26) -> DataFrame:
    first, last = (date_from, date_to) if date_from and date_to else _six_months_before(as_of)
    s = snapshot.filter(F.col("week_start").between(_date(first), _date(last)))
    top = s.orderBy(F.col("week_start").desc()).limit(max_weeks)
    return top.select("week_start", "week_label", "deploy_freq_per_week", "cfr_pct",
                      "lead_time_global_hours").orderBy("week_start")


def threshold_alerts(kpis: DataFrame, features: DataFrame) -> DataFrame:
    spark = features.sparkSession
    delayed = features.select(count_if((F.col("is_delayed") == 1) & ~F.col("CurrentStatus").isin(*FINAL))).scalar()
    critical = features.select(count_if(F.col("risk_level") == "Critical")).scalar()
    m = spark.range(1).select(
        kpis.select("cfr_pct").scalar().alias("cfr"), kpis.select("lead_time_global_hours").scalar().alias("lead"),
        kpis.select("mttr_global_hours").scalar().alias("mttr"), F.coalesce(delayed, F.lit(0)).alias("delayed"),
        F.coalesce(critical, F.lit(0)).alias("critical"))
    rows = (f"stack(5, 'cfr', CAST(cfr AS DOUBLE), {config.ALERT_CFR}D, "
            f"'lead_time', CAST(lead AS DOUBLE), {config.ALERT_LEAD}D, "
            f"'mttr', CAST(mttr AS DOUBLE), {config.ALERT_MTTR}D, "
            f"'delayed', CAST(delayed AS DOUBLE), {config.ALERT_DELAYED}D, "
            f"'critical', CAST(critical AS DOUBLE), {config.ALERT_CRITICAL}D) AS (alert, value, threshold)")
    crossed = m.select(F.expr(rows)).filter(F.col("value") > F.col("threshold"))
    n = crossed.select(F.count(F.lit(1))).scalar()
    ok = spark.range(1).select(F.lit("ok").alias("alert"), F.lit(0.0).alias("value"),
                               F.lit(0.0).alias("threshold")).filter(n == 0)
    return crossed.unionByName(ok)


def home_numbers(sections: dict[str, tuple[DataFrame, str | None]]) -> DataFrame:
    """Every number of several answers as (section, item, measure, value), ranks left out.

    ``sections`` maps a name to an answer and the column that names its rows, if it has
    more than one. Unknown numbers keep a row with a null value.
    """
    out = None
    for name, (df, item) in sections.items():
        numbers = [f.name for f in df.schema if isinstance(f.dataType, NumericType) and f.name != "rank"]
        cells = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in numbers])
        rows = df.select(F.lit(name).alias("section"), (F.col(item).cast("string") if item else F.lit("")).alias("item"),
                         F.inline(cells))
        out = rows if out is None else out.unionByName(rows)
    return out


# Teams
def team_scope(features: DataFrame, tickets: DataFrame, assignees: DataFrame, team="Squad Data") -> DataFrame:
    """Tickets of the team (via the assignee dimension), or all tickets with scope
    'all' when the team is empty or has none."""
    if team:
        keys = assignees.filter(F.col("team") == team).select("assignee_key")
        tk = tickets.join(keys, "assignee_key", "left_semi").select("TicketKey")
        in_team = features.join(tk, "TicketKey", "left_semi")
    else:
        in_team = features.limit(0)
    has = in_team.select(F.count(F.lit(1)) > 0).scalar()
    return (in_team.withColumn("scope", F.lit("team"))
            .unionByName(features.withColumn("scope", F.lit("all")))
            .filter(F.col("scope") == F.when(has, "team").otherwise("all")))


def team_kpis(scoped: DataFrame) -> DataFrame:
    spark = scoped.sparkSession
    g = scoped.agg(
        F.first("scope").alias("scope"), F.countDistinct("Assignee").alias("members"),
        F.count(F.lit(1)).alias("tickets"), count_if(F.col("CurrentStatus").isin(*FINAL)).alias("done"),
        share_pct(F.col("is_delayed") == 0, 2).alias("on_time_rate"), rnd(F.avg("lead_time_hours")).alias("avg_lead"),
        count_if(F.col("was_blocked") == 1).alias("blocked"))
    return g.select(F.coalesce("scope", F.lit("all")).alias("scope"), "members", "tickets",
                    F.coalesce("done", F.lit(0)).cast("long").alias("done"), "on_time_rate", "avg_lead",
                    F.coalesce("blocked", F.lit(0)).cast("long").alias("blocked"))


def team_radar(scoped: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))

    def share(cond):
        return F.try_divide(F.sum(F.when(cond, 1.0).otherwise(0.0)) * 100.0, F.nullif(n, F.lit(0)))
    lead = F.avg("lead_time_hours")
    a = scoped.agg(
        share(F.col("CurrentStatus").isin(*FINAL)).alias("livraison"),
        F.when(n == 0, None).when(lead.isNull(), 0.0)
         .otherwise(100.0 - F.least(lead / 2000.0 * 100.0, F.lit(100.0))).alias("rapidite"),
        (100.0 - share(F.col("is_bug") == 1)).alias("qualite"),
        (100.0 - share(F.col("was_blocked") == 1)).alias("fluidite"),
        share(F.col("is_delayed") == 0).alias("previsibilite"))
    out = a.select(F.expr("stack(5, 'livraison', livraison, 'rapidite', rapidite, 'qualite', qualite, "
                          "'fluidite', fluidite, 'previsibilite', previsibilite) AS (axis, score)"))
    return out.select("axis", F.coalesce(rnd(F.col("score"), 1), F.lit(0.0)).alias("score"))


def member_load(features: DataFrame, tickets: DataFrame, assignees: DataFrame, team=None, k=15) -> DataFrame:
    a = assignees if team is None else assignees.filter(F.col("team") == team)
    t = tickets.select("TicketKey", "assignee_key", "is_delayed").join(a.select("assignee_key", "full_name"),
                                                                        "assignee_key")
    t = t.join(features.select("TicketKey", "CurrentStatus"), "TicketKey")
    g = t.groupBy("full_name").agg(
        F.count(F.lit(1)).alias("tickets"), count_if(~F.col("CurrentStatus").isin(DEPLOYED, "Closed")).alias("open"),
        count_if(F.col("is_delayed") == 1).alias("delayed"))
    return top_k(g, [F.col("open").desc(), F.col("tickets").desc(), F.col("full_name").asc()], k).select(
        F.col("rank").cast("int"), "full_name", "tickets", "open", "delayed")


def teams_list(assignees: DataFrame) -> DataFrame:
    return (assignees.filter(F.col("team").isNotNull() & (F.trim("team") != ""))
            .groupBy("team").agg(F.count(F.lit(1)).alias("members")).orderBy("team"))


# Sprints
def _sprint_number() -> Column:
    return F.when(F.col("SprintState").rlike("^Sprint [0-9]+$"),
                  F.regexp_extract("SprintState", "^Sprint ([0-9]+)$", 1).cast("int"))


def sprint_velocity(features: DataFrame, project="PAY", k=8) -> DataFrame:
    f = features.filter(F.col("ProjectKey") == project).withColumn("sprint_number", _sprint_number()) \
        .filter(F.col("sprint_number").isNotNull())
    g = f.groupBy("sprint_number", F.col("SprintState").alias("sprint_name")).agg(
        F.count(F.lit(1)).alias("planned"), count_if(F.col("CurrentStatus").isin(*FINAL)).alias("actual"))
    g = g.withColumn("target", F.ceil(F.col("planned") * F.lit(1.15).cast("decimal(10,2)")).cast("long"))
    return g.orderBy("sprint_number").limit(k).select(F.col("sprint_number").cast("int"), "sprint_name",
                                                       "planned", "actual", "target")


def active_sprint_total(features: DataFrame) -> DataFrame:
    f = features.withColumn("_n", _sprint_number()).filter(F.col("_n").isNotNull())
    open_ = ~F.col("CurrentStatus").isin(*FINAL)
    g = f.groupBy("ProjectKey", "_n", F.col("SprintState").alias("sprint_name")).agg(
        F.count(F.lit(1)).alias("total"), count_if(open_).alias("remaining"))
    act = (g.filter(F.col("remaining") > 0).groupBy("ProjectKey")
           .agg(F.max("_n").alias("_n")))
    return g.join(act, ["ProjectKey", "_n"]).select("ProjectKey", "sprint_name", "total", "remaining")


# Projects
def project_list(projects: DataFrame, statuses: DataFrame, features: DataFrame) -> DataFrame:
    done = F.col("CurrentStatus").isin(*FINAL)
    g = features.groupBy(F.col("ProjectKey").alias("project_code")).agg(
        F.count(F.lit(1)).alias("tickets"), count_if(done).alias("_done"), rnd(F.avg("risk_score")).alias("avg_risk"),
        count_if((F.col("is_bug") == 1) & ~done).alias("open_bugs"), count_if(F.col("is_delayed") == 1).alias("delayed"))
    df = projects.join(statuses.select("project_code", "status"), "project_code", "left") \
        .join(g, "project_code", "left")
    return df.select(
        "project_code", "project_name", "domain", "status",
        F.coalesce("tickets", F.lit(0)).cast("long").alias("tickets"),
        F.coalesce(pct(F.col("_done").cast("double"), F.col("tickets"), 1), F.lit(0.0)).alias("progress"),
        F.coalesce("avg_risk", F.lit(0.0)).alias("avg_risk"),
        F.coalesce("open_bugs", F.lit(0)).cast("long").alias("open_bugs"),
        F.coalesce("delayed", F.lit(0)).cast("long").alias("delayed"))


def project_kpis(features: DataFrame, project="LAKE", date_from=dt.date(2024, 1, 1),
                 date_to=dt.date(2024, 12, 31)) -> DataFrame:
    f = features.filter(F.col("ProjectKey") == project)
    if date_from is not None:
        f = f.filter(F.to_date("Created") >= _date(date_from))
    if date_to is not None:
        f = f.filter(F.to_date("Created") <= _date(date_to))
    g = f.agg(F.count(F.lit(1)).alias("tickets"), count_if(F.col("CurrentStatus").isin(*FINAL)).alias("done"),
              count_if(F.col("is_delayed") == 1).alias("delayed"), count_if(F.col("was_blocked") == 1).alias("blocked"),
              count_if(F.col("is_bug") == 1).alias("bugs"), rnd(F.avg("lead_time_hours")).alias("avg_lead"),
              rnd(F.avg("cycle_time_hours")).alias("avg_cycle"), F.sum("nb_commits").alias("commits"))
    z = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ["done", "delayed", "blocked", "bugs", "commits"]}
    g = g.withColumns(z)
    return g.select("tickets", "done", (F.col("tickets") - F.col("done")).alias("in_progress"), "delayed",
                    "blocked", "bugs", "avg_lead", "avg_cycle", "commits")


def project_dora_row(by_project: DataFrame, project="apay") -> DataFrame:
    spark = by_project.sparkSession
    code = spark.range(1).select(F.upper(F.trim(F.lit(project))).alias("project_code"))
    d = by_project.withColumn("_hit", F.lit(True))
    df = code.join(d, code["project_code"] == d["ProjectKey"], "left")
    return df.select(
        "project_code", F.coalesce("_hit", F.lit(False)).alias("available"), "deploy_freq_per_week", "cfr_pct",
        "mttr_hours", "avg_lead_time_h", rnd(F.col("avg_lead_time_h") / 24.0, 1).alias("lead_time_days"),
        rnd(F.col("mttr_hours") / 24.0, 2).alias("mttr_days"), "data_source")


def project_finder(listing: DataFrame, q="pay", domain=None, status="Actif") -> DataFrame:
    text = (q or "").strip().lower()
    df = listing
    if text:
        df = df.filter(F.lower("project_name").contains(text) | F.lower("project_code").contains(text))
    if domain is not None:
        df = df.filter(F.col("domain") == domain)
    if status is not None:
        df = df.filter(F.col("status") == status)
    return df.select("project_code", "project_name", "domain", "status").orderBy("project_name", "project_code")


def project_status_counts(initial_status: DataFrame, features: DataFrame) -> DataFrame:
    t = features.groupBy(F.col("ProjectKey").alias("project_code")).agg(
        F.count(F.lit(1)).alias("_t"), count_if(F.col("is_delayed") == 1).alias("_d"))
    df = initial_status.join(t, "project_code", "left")
    return df.groupBy("status").agg(F.count(F.lit(1)).alias("projects"),
                                    F.coalesce(F.sum("_t"), F.lit(0)).cast("long").alias("tickets"),
                                    F.coalesce(F.sum("_d"), F.lit(0)).cast("long").alias("delayed"))


def dora_project_view(grid: DataFrame, projects: DataFrame, grain: str) -> DataFrame:
    df = grid.join(projects.select("project_code", "project_name"), "project_code", "left")
    lv = [
        levels.at_least(F.col("deploy_freq"), config.VIEW_FREQ_BOUNDS).alias("deploy_level"),
        levels.below(F.col("avg_lead_time_hours"), config.VIEW_LEAD_BOUNDS).alias("lead_level"),
        levels.below(F.col("cfr_pct"), config.VIEW_CFR_BOUNDS, null_level="Elite").alias("cfr_level"),
    ]
    if grain == "month":
        return df.select("project_code", "project_name", F.date_format("month_start", "yyyy-MM").alias("month_year"),
                         "deploy_freq", "cfr_pct", "avg_lead_time_hours", *lv)
    return df.select("project_code", "project_name", "week_start", iso_week_label("week_start").alias("week_label"),
                     "deploy_freq", "cfr_pct", "avg_lead_time_hours", *lv)


# People
def personnel_list(directory: DataFrame) -> DataFrame:
    d = F.lit("Non renseigné")
    return directory.select("id", "nom", "email", F.coalesce("departement", d).alias("departement"),
                            F.coalesce("equipe", d).alias("equipe"), "source").orderBy("nom", "email")


def person_tickets(features: DataFrame, aliases: DataFrame) -> DataFrame:
    """Ticket features with the canonical e-mail of their assignee (alias map)."""
    f = features.withColumn("_e", norm_email("AssigneeEmail"))
    return f.join(aliases, f["_e"] == aliases["alias_email"], "inner").drop("_e", "alias_email")


def _person_email(directory: DataFrame, person_id) -> DataFrame:
    return directory.filter(F.col("id") == int(person_id)).select(F.col("email").alias("canonical_email"))


def person_kpis(features: DataFrame, commits: DataFrame, aliases: DataFrame, directory: DataFrame,
                person_id=1) -> DataFrame:
    who = _person_email(directory, person_id)
    t = person_tickets(features, aliases).join(who, "canonical_email", "left_semi")
    c = commits.select(norm_email("email").alias("_e"))
    c = c.join(aliases, c["_e"] == aliases["alias_email"]).join(who, "canonical_email", "left_semi")
    g = t.agg(F.count(F.lit(1)).alias("tickets"), count_if(F.col("CurrentStatus").isin(*FINAL)).alias("done"),
              count_if(F.col("is_delayed") == 1).alias("delayed"), count_if(F.col("was_blocked") == 1).alias("blocked"),
              count_if(F.col("is_bug") == 1).alias("bugs"), rnd(F.avg("lead_time_hours")).alias("avg_lead"),
              rnd(F.avg("cycle_time_hours")).alias("avg_cycle"),
              share_pct(F.col("is_delayed") == 0, 1).alias("on_time_rate"))
    g = g.withColumns({x: F.coalesce(x, F.lit(0)).cast("long") for x in ["done", "delayed", "blocked", "bugs"]})
    return g.withColumn("commits", c.select(F.count(F.lit(1))).scalar())


def person_task_types(features: DataFrame, aliases: DataFrame, directory: DataFrame, person_id=1) -> DataFrame:
    t = person_tickets(features, aliases).join(_person_email(directory, person_id), "canonical_email", "left_semi")
    return t.groupBy("IssueType").agg(F.count(F.lit(1)).alias("tickets"))


def person_monthly_trend(features: DataFrame, aliases: DataFrame, directory: DataFrame, person_id=1,
                         as_of=None) -> DataFrame:
    t = person_tickets(features, aliases).join(_person_email(directory, person_id), "canonical_email", "left_semi")
    first, last = _six_months_before(as_of)
    return _monthly_trend(t, first, last, False)


def person_peers(features: DataFrame, aliases: DataFrame, directory: DataFrame, person_id=1, k=15) -> DataFrame:
    t = person_tickets(features, aliases)
    stats = t.groupBy("canonical_email").agg(
        F.count(F.lit(1)).alias("tickets"), count_if(F.col("CurrentStatus").isin(*FINAL)).alias("done"),
        share_pct(F.col("is_delayed") == 0, 1).alias("on_time_rate"), rnd(F.avg("lead_time_hours")).alias("avg_lead"))
    people = directory.join(stats, directory["email"] == stats["canonical_email"], "left").select(
        "id", "nom", "equipe", F.coalesce("tickets", F.lit(0)).cast("long").alias("tickets"),
        F.coalesce("done", F.lit(0)).cast("long").alias("done"), "on_time_rate", "avg_lead")
    me = directory.filter(F.col("id") == int(person_id)).select(F.col("equipe").alias("_team"))
    team = me.select("_team").scalar()
    same_team = people.filter(F.col("equipe") == team)
    top = people.orderBy(F.col("tickets").desc(), F.col("id").asc()).limit(k)
    chosen = (same_team.withColumn("_src", F.lit("team")).unionByName(top.withColumn("_src", F.lit("top")))
              .filter(F.col("_src") == F.when(team.isNull(), "top").otherwise("team")).drop("_src"))
    chosen = chosen.unionByName(people.filter(F.col("id") == int(person_id))).dropDuplicates(["id"])
    return chosen.select("id", "nom", "tickets", "done", "on_time_rate", "avg_lead",
                         (F.col("id") == int(person_id)).alias("is_current")).orderBy(F.col("done").desc(), "id")


def projects_by_completion(projects: DataFrame) -> DataFrame:
    """Projects ranked by their share of finished tickets."""
    order = Window.orderBy(F.col("completion_rate").desc(), F.col("ProjectKey").asc_nulls_last())
    return projects.select(F.row_number().over(order).cast("int").alias("rank"), "ProjectKey", "nb_tickets_total", "nb_tickets_done",
                           "completion_rate").orderBy("rank")


def assignee_detail(features: DataFrame, metrics: DataFrame, name: str) -> DataFrame:
    """An assignee's tickets, longest lead time first, with the assignee's own metrics."""
    own = features.filter(F.lower("Assignee") == name.lower())
    return own.join(metrics, "Assignee").select(
        "TicketKey", "Assignee", "nb_tickets_assigned", "nb_tickets_deployed_person", "avg_lead_time_person", "on_time_rate", "ProjectKey",
        "CurrentStatus", "IssueType", "lead_time_hours", "cycle_time_hours", "is_delayed", "was_blocked", "risk_score", "risk_level",
    ).orderBy(F.col("lead_time_hours").desc_nulls_last(), "TicketKey")
