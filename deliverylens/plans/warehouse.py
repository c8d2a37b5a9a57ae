"""Star schema: dimensions, facts, dense project grids, budgets and project status.

Dimensions are small (projects, statuses, sprints, people, days); surrogate keys
are ranks over the natural key. Facts keep one row per source row and get their
keys through left joins to the dimensions; no broadcast is forced, adaptive
execution broadcasts a dimension once its measured size is under the threshold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deliverylens import config
from deliverylens.functions import levels
from deliverylens.functions.numeric import count_if, pct, rnd, share_pct
from deliverylens.functions.periods import date_key, iso_week_label, month_start, period_start, week_start
from deliverylens.functions.text import canon_name, norm_email
from deliverylens.operators.contains_join import contains_join
from deliverylens.operators.grid import period_grid
from deliverylens.operators.numbering import numbered
from deliverylens.plans.features import author_emails
from deliverylens.plans.identity import roster_by_name

DONE_ANY = list(config.FINAL_STATUSES)


def _rank_key(order_cols) -> F.Column:
    """Surrogate key 1.. in the order of a dimension's natural key (dimensions are
    small, so one ordered numbering is fine)."""
    return F.row_number().over(Window.orderBy(*order_cols)).cast("int")


MONTHS = ["Janvier", "Fevrier", "Mars", "Avril", "Mai", "Juin", "Juillet", "Aout", "Septembre", "Octobre", "Novembre",
          "Decembre"]
DAYS = ["Lundi", "Mardi", "Mercredi", "Jeudi", "Vendredi", "Samedi", "Dimanche"]


def date_dimension(spark, first: dt.date = dt.date(2020, 1, 1), last: dt.date = dt.date(2027, 12, 31)) -> DataFrame:
    """Calendar: key yyyymmdd, ISO week and its label, French names, weekend, semester."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("full_date"))
    d = F.col("full_date")
    weekday = F.weekday(d) + 1
    return days.select(
        date_key(d).alias("date_key"), "full_date", F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        F.element_at(F.array(*map(F.lit, MONTHS)), F.month(d)).alias("month_name"), F.date_format(d, "yyyy-MM").alias("month_year"),
        F.weekofyear(d).alias("week_of_year"), iso_week_label(d).alias("week_label"), F.dayofmonth(d).alias("day_of_month"),
        weekday.alias("day_of_week"), F.element_at(F.array(*map(F.lit, DAYS)), weekday).alias("day_name"),
        (weekday >= 6).alias("is_weekend"), F.when(F.month(d) <= 6, 1).otherwise(2).alias("semester"))


def calendar_activity(calendar: DataFrame, tickets: DataFrame, commits: DataFrame, deployments: DataFrame) -> DataFrame:
    """The calendar with the tickets, commits and pipelines of each day."""
    out = calendar
    for name, fact, column in (("tickets_created", tickets, "created_date_key"), ("tickets_resolved", tickets, "resolved_date_key"),
                               ("commits", commits, "date_key"), ("pipelines", deployments, "date_key")):
        daily = fact.groupBy(F.col(column).alias("date_key")).agg(F.count(F.lit(1)).alias(name))
        out = out.join(daily, "date_key", "left")
    return out.fillna(0, ["tickets_created", "tickets_resolved", "commits", "pipelines"])


# Level, lower and upper score, colour.
RISK_LEVELS = [("Low", 0.0, 2.9, "#00B050"), ("Medium", 3.0, 5.9, "#FFC000"), ("High", 6.0, 7.9, "#FF6600"), ("Critical", 8.0, 10.0, "#FF0000")]
DORA_LEVELS = [("Elite", 4.0, 4.0, "#00B050"), ("High", 3.0, 3.0, "#92D050"), ("Medium", 2.0, 2.0, "#FFC000"), ("Low", 1.0, 1.0, "#FF0000")]
LEVEL_KEYS = ["deploy_level_key", "lead_level_key", "cfr_level_key", "mttr_level_key"]


def level_dimensions(tickets: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Risk and DORA levels with how often the facts use each."""
    rows = [(dimension, i, *level) for dimension, levels_ in (("risk", RISK_LEVELS), ("dora", DORA_LEVELS)) for i, level in enumerate(levels_, 1)]
    known = tickets.sparkSession.createDataFrame(
        rows, "dimension string, level_key int, level string, min_score double, max_score double, color string")
    risk = tickets.groupBy(F.lit("risk").alias("dimension"), F.col("risk_level").alias("used")).agg(F.count(F.lit(1)).alias("uses"))
    dora = (snapshot.select(F.explode(F.array(*LEVEL_KEYS)).alias("used"))
            .groupBy(F.lit("dora").alias("dimension"), F.col("used").cast("string").alias("used")).agg(F.count(F.lit(1)).alias("uses")))
    known = known.withColumn("used", F.when(F.col("dimension") == "risk", F.col("level")).otherwise(F.col("level_key").cast("string")))
    return known.join(risk.unionByName(dora), ["dimension", "used"], "left").drop("used").fillna(0, ["uses"])


def warehouse_key_check(facts: dict[str, tuple[DataFrame, dict[str, DataFrame]]]) -> DataFrame:
    """Null keys of each fact, and keys that its dimensions don't know.

    ``facts`` gives each fact and, by key column, a table whose one column holds the
    dimension's keys. All columns of a fact are checked in one pass.
    """
    out = None
    for fact, (rows, columns) in facts.items():
        spread = rows.select(F.explode(F.array(*[F.struct(F.lit(c).alias("key_column"), F.col(c).cast("int").alias("key")) for c in columns])).alias("k"))
        used = spread.select("k.*").groupBy("key_column", "key").agg(F.count(F.lit(1)).alias("n"))
        known = None
        for column, keys in columns.items():
            one = keys.toDF("known").select(F.lit(column).alias("in_column"), F.col("known").cast("int").alias("known")).distinct()
            known = one if known is None else known.unionByName(one)
        found = used.join(known, (F.col("key_column") == F.col("in_column")) & (F.col("key") == F.col("known")), "left").groupBy("key_column").agg(
            F.sum("n").alias("total_rows"), F.sum(F.when(F.col("key").isNull(), F.col("n")).otherwise(0)).alias("null_keys"),
            F.sum(F.when(F.col("key").isNotNull() & F.col("known").isNull(), F.col("n")).otherwise(0)).alias("orphans"))
        every = rows.sparkSession.createDataFrame([(fact, c) for c in columns], "fact string, key_column string")
        one = every.join(found, "key_column", "left").fillna(0, ["total_rows", "null_keys", "orphans"])
        out = one if out is None else out.unionByName(one)
    return out.select("fact", "key_column", "total_rows", "null_keys", "orphans", (F.col("orphans") == 0).alias("passed"))


def project_dimension(features: DataFrame) -> DataFrame:
    p = (features.filter(F.col("ProjectKey").isNotNull()).groupBy("ProjectKey")
         .agg(F.min("Project").alias("project_name")))
    name = F.lower(F.col("project_name"))
    domain = F.lit(config.DEFAULT_PROJECT_DOMAIN)
    for words, label in reversed(config.PROJECT_DOMAIN_KEYWORDS):
        hit = F.lit(False)
        for w in words:
            hit = hit | F.coalesce(name.contains(w), F.lit(False))
        domain = F.when(hit, F.lit(label)).otherwise(domain)
    return p.select(_rank_key([F.col("ProjectKey")]).alias("project_key"),
                    F.col("ProjectKey").alias("project_code"), "project_name", domain.alias("domain"))


def status_dimension(history: DataFrame) -> DataFrame:
    spark = history.sparkSession
    rows = [(i, s, i, "To Do" if s == "To Do" else ("Done" if s == config.DEPLOYED_STATUS else "In Progress"),
             s == config.DEPLOYED_STATUS) for i, s in enumerate(config.WORKFLOW_STATUSES, start=1)]
    conf = spark.createDataFrame(rows, "status_key int, status_name string, workflow_order int, "
                                       "category string, is_final boolean")
    seen = (history.select(F.trim("Status").alias("status_name"), "StatusCategory")
            .filter(F.col("status_name").isNotNull()))
    seen = seen.join(conf.select("status_name"), "status_name", "left_anti")
    cat = seen.groupBy("status_name", "StatusCategory").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("status_name").orderBy(F.col("_n").desc(), F.col("StatusCategory").asc_nulls_last())
    cat = cat.withColumn("_r", F.row_number().over(w)).filter("_r = 1")
    n_conf = len(config.WORKFLOW_STATUSES)
    extra = cat.select(
        (F.row_number().over(Window.orderBy("status_name")) + n_conf).cast("int").alias("status_key"),
        "status_name",
        (F.row_number().over(Window.orderBy("status_name")) + n_conf).cast("int").alias("workflow_order"),
        F.col("StatusCategory").alias("category"),
        F.col("status_name").isin("Done", "Closed", "Resolved").alias("is_final"))
    return conf.unionByName(extra)


def sprint_dimension(features: DataFrame) -> DataFrame:
    s = (features.filter(F.col("ProjectKey").isNotNull())
         .select(F.col("SprintState").alias("sprint_name"), F.col("ProjectKey").alias("project_code"))
         .distinct())
    num = F.when(F.col("sprint_name").rlike("^Sprint [0-9]+$"),
                 F.regexp_extract("sprint_name", "^Sprint ([0-9]+)$", 1).cast("int"))
    return numbered(s, "sprint_key", [F.col("project_code")], [F.col("sprint_name").asc_nulls_first()]).select(
        "sprint_key", "sprint_name", "project_code", num.alias("sprint_number"))


def assignee_dimension(directory: DataFrame, roster: DataFrame, features: DataFrame,
                       aliases: DataFrame) -> DataFrame:
    """People of the directory (with roster role), then tracker assignees whose
    e-mail maps to no directory person."""
    r = roster_by_name(roster).select("key", F.col("job_title").alias("role"))
    d = (directory.withColumn("key", canon_name("nom")).join(r, "key", "left")
         .select(F.col("id").alias("assignee_key"), "email", F.col("nom").alias("full_name"),
                 F.col("equipe").alias("team"), "departement", "role"))
    mapped = aliases.join(directory.select(F.col("email").alias("canonical_email")), "canonical_email")
    a = (features.select("Assignee", norm_email("AssigneeEmail").alias("e"))
         .filter(F.col("Assignee").isNotNull()))
    a = a.join(mapped, a["e"] == mapped["alias_email"], "left")
    unmapped = (a.groupBy("Assignee").agg(F.min("e").alias("email"),
                                          F.max(F.col("alias_email").isNotNull().cast("int")).alias("_m"))
                .filter("_m = 0"))
    top = directory.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    extra = numbered(unmapped, "_n", [F.substring("Assignee", 1, 3)], [F.col("Assignee")]).select(
        (top + F.col("_n")).cast("int").alias("assignee_key"),
        "email", F.col("Assignee").alias("full_name"), F.lit(None).cast("string").alias("team"),
        F.lit(None).cast("string").alias("departement"), F.lit(None).cast("string").alias("role"))
    return d.unionByName(extra)


def ticket_assignee_keys(features: DataFrame, aliases: DataFrame, assignees: DataFrame) -> DataFrame:
    """TicketKey -> assignee_key: by the canonical e-mail, else by full name."""
    f = features.select("TicketKey", "Assignee", norm_email("AssigneeEmail").alias("e"))
    f = f.join(aliases, f["e"] == aliases["alias_email"], "left")
    by_mail = assignees.groupBy(F.col("email").alias("_ke")).agg(F.min("assignee_key").alias("_k1"))
    by_name = assignees.groupBy(F.col("full_name").alias("_kn")).agg(F.min("assignee_key").alias("_k2"))
    f = f.join(by_mail, F.col("canonical_email") == F.col("_ke"), "left")
    f = f.join(by_name, F.col("Assignee") == F.col("_kn"), "left")
    return f.select("TicketKey", F.coalesce("_k1", "_k2").alias("assignee_key"))


def ticket_fact(features: DataFrame, projects: DataFrame, statuses: DataFrame, sprints: DataFrame,
                assignee_keys: DataFrame) -> DataFrame:
    f = features
    f = f.join(projects.select(F.col("project_code").alias("_pc"), "project_key"),
               F.col("ProjectKey") == F.col("_pc"), "left")
    f = f.join(statuses.select(F.col("status_name").alias("_sn"), "status_key"),
               F.col("CurrentStatus") == F.col("_sn"), "left")
    f = f.join(sprints.select(F.col("sprint_name").alias("_sp"), F.col("project_code").alias("_spc"),
                              "sprint_key"),
               (F.col("SprintState") == F.col("_sp")) & (F.col("ProjectKey") == F.col("_spc")), "left")
    f = f.join(assignee_keys, "TicketKey", "left")
    return f.select(
        "TicketKey", "project_key", "status_key", "sprint_key", "assignee_key",
        date_key("Created").alias("created_date_key"), date_key("ResolutionDate").alias("resolved_date_key"),
        date_key("DueDate").alias("due_date_key"), "lead_time_hours", "cycle_time_hours",
        "time_blocked_hours", "nb_commits", "nb_mrs", "is_delayed", "was_blocked", "is_bug",
        "risk_score", "risk_level")


#: Grouping columns of the ticket totals, by the name of their level.
TOTAL_LEVELS = {
    "all": [], "domain": ["domain"], "project": ["domain", "project_code"], "team": ["team"], "month": ["month_start"],
    "project_month": ["domain", "project_code", "month_start"], "team_month": ["team", "month_start"],
}


def delivery_totals(tickets: DataFrame, projects: DataFrame, assignees: DataFrame) -> DataFrame:
    """Ticket totals by domain, project, team and month, with subtotals and the grand total, in one pass.

    ``level`` tells a subtotal from a group whose value is unknown: both hold a null.
    """
    rows = (tickets.join(projects.select("project_key", "domain", "project_code"), "project_key", "left")
            .join(assignees.select("assignee_key", "team"), "assignee_key", "left")
            .withColumn("month_start", F.trunc(F.to_date(F.col("created_date_key").cast("string"), "yyyyMMdd"), "month")))
    columns = ["domain", "project_code", "team", "month_start"]
    totals = rows.groupingSets([[F.col(c) for c in level] for level in TOTAL_LEVELS.values()], *columns).agg(
        F.grouping_id(*columns).alias("outside"), F.count(F.lit(1)).alias("tickets"), count_if(F.col("is_delayed") == 1).alias("delayed"),
        F.countDistinct("assignee_key").alias("people"), F.avg("lead_time_hours").alias("mean_lead_hours"))
    level = F.lit(None).cast("string")
    for name, inside in TOTAL_LEVELS.items():
        # A bit is set for each column outside the level, the first column's being the highest.
        outside = sum(1 << i for i, c in enumerate(reversed(columns)) if c not in inside)
        level = F.when(F.col("outside") == outside, name).otherwise(level)
    return totals.select(level.alias("level"), *columns, "tickets", "delayed", "people", "mean_lead_hours")


def deployment_fact(runs: DataFrame) -> DataFrame:
    return runs.select("pipeline_id", date_key("created_at").alias("date_key"), "status", "ref",
                       "is_production", (F.col("status") == "failed").alias("is_failed"), "duration_minutes")


def commit_fact(commits: DataFrame, features: DataFrame, projects: DataFrame, aliases: DataFrame,
                assignees: DataFrame) -> DataFrame:
    t = features.select(F.col("TicketKey").alias("_tk"), F.col("ProjectKey").alias("_tp"))
    c = commits.select("sha", "date", "TicketKey", norm_email("email").alias("_e"))
    # About half of the commits have no ticket: they pass by the join instead of meeting in one task.
    keyed = c.filter(F.col("TicketKey").isNotNull()).join(t, F.col("TicketKey") == F.col("_tk"), "left")
    c = keyed.unionByName(c.filter(F.col("TicketKey").isNull()), allowMissingColumns=True)
    c = c.join(projects.select(F.col("project_code").alias("_pc"), "project_key"),
               F.col("_tp") == F.col("_pc"), "left")
    c = c.join(aliases, c["_e"] == aliases["alias_email"], "left")
    c = c.withColumn("canonical_email", F.coalesce("canonical_email", "_e"))
    keys = assignees.groupBy(F.col("email").alias("_ae")).agg(F.min("assignee_key").alias("assignee_key"))
    c = c.join(keys, c["canonical_email"] == keys["_ae"], "left")
    return c.select("sha", date_key("date").alias("date_key"), "TicketKey",
                    F.col("_tk").isNotNull().alias("is_linked"), "project_key", "canonical_email",
                    "assignee_key")


def records_by_team(features: DataFrame, commits: DataFrame, mrs: DataFrame, runs: DataFrame, jobs: DataFrame, tickets: DataFrame,
                    commit_facts: DataFrame, aliases: DataFrame, assignees: DataFrame) -> list[DataFrame]:
    """Tickets, commits, merge requests, pipelines and jobs with the ``team`` of the person behind them.

    A pipeline belongs to the author of its commit, a job to its pipeline. Records that
    lead to no team are left out.
    """
    people = assignees.filter(F.trim("team") != "").select("assignee_key", "team")
    # Several people may share an e-mail; the first one counts, as in the commit fact.
    emails = (assignees.groupBy(F.col("email").alias("canonical_email")).agg(F.min("assignee_key").alias("assignee_key"))
              .join(people, "assignee_key").select("canonical_email", "team"))
    own_commits = commit_facts.join(people, "assignee_key").select("sha", "TicketKey", "team")
    own_runs = runs.join(own_commits.select("sha", "team"), "sha")
    author = F.when(F.col("author").contains("@"), F.col("author")).otherwise(F.col("author_email"))
    own_mrs = (mrs.join(author_emails(commits), "author", "left").withColumn("alias_email", norm_email(author))
               .join(aliases, "alias_email").join(emails, "canonical_email"))
    return [features.join(tickets.select("TicketKey", "assignee_key").join(people, "assignee_key"), "TicketKey"), own_commits, own_mrs,
            own_runs, jobs.join(own_runs.select("pipeline_id", "team"), "pipeline_id")]


def weekly_dora_snapshot(features: DataFrame, runs: DataFrame) -> DataFrame:
    p = runs.groupBy(week_start("created_at").alias("week_start")).agg(
        F.count(F.lit(1)).alias("total_pipelines"), count_if(F.col("status") == "failed").alias("failed_pipelines"))
    lt = (features.filter(F.col("Created").isNotNull())
          .groupBy(week_start("Created").alias("week_start"))
          .agg(F.avg("lead_time_hours").alias("_lead")))
    df = p.join(lt, "week_start", "left")
    freq = F.col("total_pipelines") / 7.0
    cfr = pct(F.col("failed_pipelines").cast("double"), F.col("total_pipelines"), 2)
    lead = F.col("_lead")
    df = df.select(
        date_key("week_start").alias("date_key"), "week_start", iso_week_label("week_start").alias("week_label"),
        F.col("total_pipelines").alias("deployment_count"), "total_pipelines", "failed_pipelines",
        freq.alias("deploy_freq_per_week"), cfr.alias("cfr_pct"),
        lead.alias("lead_time_jira_hours"), lead.alias("lead_time_global_hours"))
    return df.select("*",
                     levels.level_key(levels.at_least(F.col("deploy_freq_per_week"), config.DORA_FREQ_BOUNDS)).alias("deploy_level_key"),
                     levels.level_key(levels.below(F.col("lead_time_global_hours"), config.SNAPSHOT_LEAD_BOUNDS)).alias("lead_level_key"),
                     levels.level_key(levels.at_most(F.col("cfr_pct"), config.DORA_CFR_BOUNDS)).alias("cfr_level_key"),
                     F.lit(1).alias("mttr_level_key"))


def team_performance_fact(tickets: DataFrame, features: DataFrame) -> DataFrame:
    t = (tickets.filter(F.col("assignee_key").isNotNull() & F.col("project_key").isNotNull())
         .join(features.select("TicketKey", "CurrentStatus"), "TicketKey"))
    g = t.groupBy("assignee_key", "project_key").agg(
        F.count(F.lit(1)).alias("nb_tickets"), count_if(F.col("CurrentStatus").isin(*DONE_ANY)).alias("nb_done"),
        F.avg(F.when(F.col("is_delayed") == 0, 100.0).otherwise(0.0)).alias("_on"),
        F.avg(F.when(F.col("CurrentStatus").isin(*DONE_ANY), 100.0).otherwise(0.0)).alias("_cmp"),
        F.coalesce(F.avg("lead_time_hours"), F.lit(0.0)).alias("_lead"))
    score = (0.40 * F.col("_on") + 0.30 * F.col("_cmp")
             + 0.30 * (1 - F.least(F.col("_lead"), F.lit(2000.0)) / 2000.0) * 100)
    return g.select("assignee_key", "project_key", "nb_tickets", "nb_done",
                    rnd(F.col("_on")).alias("on_time_rate"), rnd(F.col("_cmp")).alias("completion_rate"),
                    rnd(F.col("_lead")).alias("avg_lead"),
                    F.least(F.lit(100.0), F.greatest(F.lit(0.0), rnd(score))).alias("performance_score"))


def _as_of_date(as_of) -> dt.date:
    a = as_of or config.DEFAULT_AS_OF
    return a.date() if isinstance(a, dt.datetime) else (a if isinstance(a, dt.date) else dt.date.fromisoformat(str(a)[:10]))


def project_grid(features: DataFrame, runs: DataFrame, projects: DataFrame, grain: str, as_of=None,
                 first: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Dense project x period DORA grid, zero-filled. Pipelines match a project when
    the upper-cased ref contains its code; tickets give flow and lead time."""
    last = _as_of_date(as_of)
    if grain == "week":
        # Mondays on or before as_of.
        first = first - dt.timedelta(days=first.weekday())
    else:
        # Months that start before as_of.
        last = last - dt.timedelta(days=1)
    col = "week_start" if grain == "week" else "month_start"
    grid = period_grid(projects.select("project_code"), "project_code", first, last, grain, col)
    r = runs.withColumn("_ref_u", F.upper("ref"))
    pp = contains_join(r, "_ref_u", projects.select("project_code"), "project_code")
    p = pp.groupBy("project_code", period_start("created_at", grain).alias(col)).agg(
        F.count(F.lit(1)).alias("deployments"), count_if(F.col("status") == "failed").alias("failed"))
    f = features.select(F.col("ProjectKey").alias("project_code"), "lead_time_is_final", "ResolutionDate",
                        "Created", "lead_time_hours", "is_delayed")
    res = (f.filter((F.col("lead_time_is_final") == 1) & F.col("ResolutionDate").isNotNull())
           .groupBy("project_code", period_start("ResolutionDate", grain).alias(col)).agg(
        F.count(F.lit(1)).alias("resolved"), F.avg("lead_time_hours").alias("_lead"),
        share_pct(F.col("is_delayed") == 0, 1).alias("on_time_pct"),
        count_if(F.col("is_delayed") == 1).alias("delayed")))
    cre = (f.filter(F.col("Created").isNotNull())
           .groupBy("project_code", period_start("Created", grain).alias(col))
           .agg(F.count(F.lit(1)).alias("created")))
    df = grid.join(p, ["project_code", col], "left").join(res, ["project_code", col], "left") \
        .join(cre, ["project_code", col], "left")
    df = df.withColumns({c: F.coalesce(c, F.lit(0)).cast("long")
                         for c in ["deployments", "failed", "resolved", "created", "delayed"]})
    freq = F.col("deployments") / 4.33 if grain == "month" else F.col("deployments").cast("double")
    lead = F.when(F.col("_lead") == 0, F.lit(None)).otherwise(rnd(F.col("_lead")))
    return df.select(
        "project_code", col, "deployments", "failed", rnd(freq).alias("deploy_freq"),
        F.coalesce(pct(F.col("failed").cast("double"), F.col("deployments"), 1), F.lit(0.0)).alias("cfr_pct"),
        lead.alias("avg_lead_time_hours"), rnd(lead / 24.0, 1).alias("lead_time_days"), "resolved",
        F.coalesce("on_time_pct", F.lit(0.0)).alias("on_time_pct"), "created", "delayed")


def project_budget(commits: DataFrame, features: DataFrame) -> DataFrame:
    t = features.select(F.col("TicketKey").alias("_tk"), F.col("ProjectKey").alias("project_code"))
    c = (commits.select("TicketKey", norm_email("email").alias("person"), F.to_date("date").alias("day"))
         .filter(F.col("TicketKey").isNotNull() & F.col("person").isNotNull()))
    c = c.join(t, c["TicketKey"] == t["_tk"], "inner").filter(F.col("project_code").isNotNull())
    per_person = c.groupBy("project_code", "person").agg(F.countDistinct("day").alias("_days"))
    g = per_person.groupBy("project_code").agg(F.count(F.lit(1)).alias("nb_people"),
                                               F.sum("_days").cast("long").alias("active_days"))
    return g.withColumn("budget", (F.col("active_days") * config.DAILY_RATE).cast("decimal(12,2)"))


def status_updates_checked(updates: DataFrame, projects: DataFrame) -> DataFrame:
    """Updates with their upper-trimmed code and a rejection reason (null if valid)."""
    u = updates.withColumn("project_code", F.upper(F.trim("project_code")))
    known = projects.select(F.col("project_code").alias("_known"))
    u = u.join(known, u["project_code"] == known["_known"], "left")
    reason = (F.when(F.col("_known").isNull(), "unknown project")
              .when(~F.coalesce(F.col("status").isin(*config.PROJECT_STATUSES), F.lit(False)), "invalid status"))
    return u.withColumn("reason", reason).drop("_known")


def project_status_override(updates: DataFrame, projects: DataFrame) -> DataFrame:
    """Latest valid update per known project, with the number of rejected updates."""
    u = status_updates_checked(updates, projects)
    valid = u.filter(F.col("reason").isNull())
    w = Window.partitionBy("project_code").orderBy(F.col("updated_at").desc(), F.col("update_id").desc())
    latest = valid.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r", "reason")
    rej = (u.filter(F.col("reason").isNotNull()).groupBy("project_code")
           .agg(F.count(F.lit(1)).alias("rejected")))
    out = latest.join(rej, "project_code", "full_outer")
    return out.select("project_code", "status", "updated_at", "update_id",
                      F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"))


def project_initial_status(features: DataFrame, projects: DataFrame, updates: DataFrame) -> DataFrame:
    d = features.groupBy(F.col("ProjectKey").alias("project_code")).agg(
        share_pct(F.col("CurrentStatus").isin(*DONE_ANY), 1).alias("done_pct"))
    df = projects.select("project_code").join(d, "project_code", "left") \
        .withColumn("done_pct", F.coalesce("done_pct", F.lit(0.0)))
    init = (F.when(F.col("done_pct") >= 75, "Terminé").when(F.col("done_pct") >= 30, "Actif")
            .otherwise("En attente"))
    ov = (project_status_override(updates, projects).filter(F.col("update_id").isNotNull())
          .select("project_code", F.col("status").alias("_st")))
    df = df.withColumn("initial_status", init).join(ov, "project_code", "left")
    return df.select("project_code", "done_pct", "initial_status",
                     F.coalesce("_st", "initial_status").alias("status"))


def valid_requests(requests: DataFrame, projects: DataFrame) -> DataFrame:
    """Requests of known projects whose range isn't reversed, with the code in its stored form."""
    r = requests.withColumn("project_code", F.upper(F.trim("project_code"))).filter(F.col("date_from") <= F.col("date_to"))
    return r.join(projects.select("project_code"), "project_code", "left_semi")


def _range_totals(requests: DataFrame, rows: DataFrame, measures: dict[str, F.Column]) -> DataFrame:
    """Sums of ``measures`` over each request's days. Rows are added up by project and day
    first, so a request meets days, not rows."""
    daily = rows.filter(F.col("day").isNotNull()).groupBy("project_code", "day").agg(
        *[F.sum(m).alias(name) for name, m in measures.items()])
    r = requests.select("project_code", "date_from", "date_to",
                        F.explode(F.sequence("date_from", "date_to")).alias("day"))
    return r.join(daily, ["project_code", "day"]).groupBy("project_code", "date_from", "date_to").agg(
        *[F.sum(name).alias(name) for name in measures])


def on_demand_dora(requests: DataFrame, features: DataFrame, runs: DataFrame, by_project: DataFrame,
                   commits_fact: DataFrame, projects: DataFrame, jobs: DataFrame,
                   stored: DataFrame | None = None) -> DataFrame:
    """DORA figures of a project over a date range for each new request.

    Requests already in ``stored`` are skipped. Every figure is a sum or a quotient of
    sums, so tickets, pipelines and commits are totalled by project and day before they
    meet the requests.
    """
    keys = ["project_code", "date_from", "date_to"]
    req = valid_requests(requests, projects).select(*keys).distinct()
    if stored is not None:
        req = req.join(stored.select(*keys), keys, "left_anti")

    done, bug = F.col("lead_time_is_final") == 1, F.col("is_bug") == 1
    lead = F.col("lead_time_hours")

    def n(condition):
        return F.when(condition, 1).otherwise(0)
    tickets = _range_totals(req, features.withColumnRenamed("ProjectKey", "project_code").withColumn("day", F.to_date("Created")), {
        "tickets_total": F.lit(1), "tickets_done": n(done), "_lead": F.when(done, lead), "_lead_n": n(done & lead.isNotNull()),
        "_delayed": n(done & (F.col("is_delayed") == 1)), "_bugs": n(done & bug),
        "_bug_lead": F.when(done & bug, lead), "_bug_lead_n": n(done & bug & lead.isNotNull())})
    refs = contains_join(runs.withColumn("_ref_u", F.upper("ref")), "_ref_u", projects.select("project_code"), "project_code")
    pipelines = _range_totals(req, refs.withColumn("day", F.to_date("created_at")),
                              {"_pipes": F.lit(1), "_failed": n(F.col("status") == "failed")})
    dated = (commits_fact.filter(F.col("project_key").isNotNull())
             .join(projects.select("project_key", "project_code"), "project_key")
             .withColumn("day", F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")))
    commits = _range_totals(req, dated, {"nb_commits": F.lit(1)})

    df = req.join(tickets, keys, "left").join(pipelines, keys, "left").join(commits, keys, "left")
    df = df.join(by_project.select(F.col("ProjectKey").alias("project_code"), "data_source"), "project_code", "left")
    df = df.fillna(0, [c for c in df.columns if c not in (*keys, "data_source")])
    weeks = F.datediff("date_to", "date_from") / 7.0
    git = F.coalesce(F.col("data_source").contains("git"), F.lit(False)) & (F.col("_pipes") > 0)

    def ratio(a, b, times=1.0):
        return F.coalesce(F.try_divide(a * F.lit(times), F.nullif(b.cast("double"), F.lit(0.0))), F.lit(0.0))
    df = df.withColumns({
        "_mean": ratio(F.col("_lead"), F.col("_lead_n")), "_delay": ratio(F.col("_delayed"), F.col("tickets_done"), 100.0),
        "_freq": ratio(F.when(git, F.col("_pipes")).otherwise(F.col("tickets_done")), weeks),
        "_cfr": F.when(git, ratio(F.col("_failed"), F.col("_pipes"), 100.0))
                 .otherwise(ratio(F.col("_bugs"), F.col("tickets_done"), 100.0)),
        "_mttr": ratio(F.col("_bug_lead"), F.col("_bug_lead_n"))})
    risk = F.least(F.lit(100.0), 0.4 * F.col("_cfr") + 0.4 * F.col("_delay")
                   + 0.2 * F.least(F.col("_mean") / 500.0 * 100.0, F.lit(100.0)))
    failed_jobs = jobs.select(count_if(F.col("status") == "failed")).scalar()
    return df.select(
        *keys, F.col("tickets_total").cast("long").alias("tickets_total"), F.col("tickets_done").cast("long").alias("tickets_done"),
        rnd(F.col("_mean")).alias("lead_time_mean"), rnd(F.col("_delay")).alias("delay_rate"), rnd(F.col("_freq"), 3).alias("deploy_freq"),
        rnd(F.col("_cfr")).alias("cfr_pct"), rnd(F.col("_mttr")).alias("mttr"), F.col("nb_commits").cast("long").alias("nb_commits"),
        F.coalesce(failed_jobs, F.lit(0)).cast("long").alias("failed_jobs"), rnd(risk, 1).alias("risk_score"))


GRID_STORED_COLUMNS = ["project_code", "month_start", "deployments", "failed", "deploy_freq", "cfr_pct",
                       "resolved", "created", "delayed"]


def stamped_grid(grid: DataFrame, loaded_at: int) -> DataFrame:
    return grid.select(*GRID_STORED_COLUMNS, F.lit(loaded_at).cast("int").alias("loaded_at"))


HISTORY_TARGET = [("snapshot_date", "date"), ("ProjectKey", "string"), ("nb_tickets", "bigint"),
                  ("avg_lead_time_h", "double"), ("deploy_freq_per_week", "double"), ("cfr_pct", "double"),
                  ("mttr_hours", "double"), ("project_status", "string")]


def snapshot_rows(by_project: DataFrame, snapshot_date: dt.date) -> DataFrame:
    """dora_by_project stamped with a snapshot date and aligned to the history schema."""
    from deliverylens.sources.sinks import align_to
    return align_to(by_project.withColumn("snapshot_date", F.lit(snapshot_date)), HISTORY_TARGET)
