"""Identity resolution: match people across git, the tracker and the team roster.

Everything is keyed joins and windows over small per-person groups; no loop runs
on the driver and every choice is made by a total order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deliverylens import config
from deliverylens.functions.numeric import rnd
from deliverylens.functions.text import (canon_name, display_name_from_email, domain_department,
                                         domain_rank, email_is_valid, first_line, norm_email)
from deliverylens.operators.components import connected_components
from deliverylens.operators.numbering import numbered
from deliverylens.operators.similar import similar_texts
from deliverylens.sources.staging import staged

SOURCE_RANK = {"git+jira": 1, "jira": 2, "git": 3}


def identity_candidates(features: DataFrame, commits: DataFrame) -> DataFrame:
    """Valid git and tracker e-mails as one candidate list (full outer match)."""
    git = (commits.select(norm_email("email").alias("email")).filter(email_is_valid(F.col("email")))
           .groupBy("email").agg(F.count(F.lit(1)).alias("nb_commits")))
    f = features.select(norm_email("AssigneeEmail").alias("email"), "Assignee", "ProjectKey") \
        .filter(email_is_valid(F.col("email")))
    names = f.groupBy("email").agg(
        F.min(F.when(F.col("Assignee") != config.DEFAULT_ASSIGNEE, F.col("Assignee"))).alias("jira_name"))
    proj = (f.filter(F.col("ProjectKey").isNotNull()).groupBy("email", "ProjectKey")
            .agg(F.count(F.lit(1)).alias("_n")))
    w = Window.partitionBy("email").orderBy(F.col("_n").desc(), F.col("ProjectKey").asc())
    proj = (proj.withColumn("_r", F.row_number().over(w)).filter("_r = 1")
            .select("email", F.col("ProjectKey").alias("project")))
    jira = names.join(proj, "email", "left").withColumn("_jira", F.lit(True))
    df = git.withColumn("_git", F.lit(True)).join(jira, "email", "full_outer")
    source = (F.when(F.col("_git") & F.col("_jira"), "git+jira")
              .when(F.col("_git"), "git").otherwise("jira"))
    return df.select(
        "email", source.alias("source"),
        F.coalesce("jira_name", display_name_from_email(F.col("email"))).alias("name"),
        "project", domain_department(F.col("email")).alias("department"),
        F.coalesce("nb_commits", F.lit(0)).cast("long").alias("nb_commits"))


def roster_by_name(roster: DataFrame) -> DataFrame:
    """One roster row per canonical name (smallest name first): team and department."""
    r = roster.select(canon_name("name").alias("key"), "name", "job_title",
                      F.nullif(F.trim("department"), F.lit("")).alias("r_department"),
                      first_line("teams").alias("r_team"))
    r = r.filter(F.col("key").isNotNull())
    w = Window.partitionBy("key").orderBy(F.col("name").asc(), F.col("job_title").asc_nulls_last(),
                                          F.col("r_department").asc_nulls_last(),
                                          F.col("r_team").asc_nulls_last())
    return r.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")


def _keyed(candidates: DataFrame) -> DataFrame:
    return candidates.withColumn("key", F.coalesce(canon_name("name"), F.col("email")))


def person_directory(candidates: DataFrame, roster: DataFrame) -> DataFrame:
    """One row per person (candidates sharing a canonical name), with the best
    e-mail, merged sources, department and team from the roster, and a stable id."""
    c = _keyed(candidates)
    w = Window.partitionBy("key").orderBy(domain_rank(F.col("email")), F.col("email"))
    chosen = c.withColumn("_r", F.row_number().over(w)).filter("_r = 1").select(
        "key", "email", F.col("name").alias("nom"), F.col("department").alias("_dom_dept"))
    sides = c.groupBy("key").agg(
        F.max(F.col("source").isin("git", "git+jira").cast("int")).alias("_g"),
        F.max(F.col("source").isin("jira", "git+jira").cast("int")).alias("_j"))
    source = (F.when((F.col("_g") == 1) & (F.col("_j") == 1), "git+jira")
              .when(F.col("_g") == 1, "git").otherwise("jira"))
    people = chosen.join(sides, "key").join(roster_by_name(roster), "key", "left")
    people = people.select(
        "email", "nom", source.alias("source"),
        F.coalesce("r_department", "r_team", "_dom_dept").alias("departement"),
        F.coalesce("r_team", "r_department").alias("equipe"))
    rank = F.when(F.col("source") == "git+jira", 1).when(F.col("source") == "jira", 2).otherwise(3)
    return numbered(people, "id", [rank, F.substring("email", 1, 3)], [F.col("email")]) \
        .select("id", "email", "nom", "departement", "equipe", "source")


def email_alias_map(candidates: DataFrame) -> DataFrame:
    """Every candidate e-mail -> the canonical e-mail of its person."""
    c = _keyed(candidates)
    w = Window.partitionBy("key").orderBy(domain_rank(F.col("email")), F.col("email"))
    return c.select(F.col("email").alias("alias_email"),
                    F.first("email").over(w.rowsBetween(Window.unboundedPreceding,
                                                        Window.unboundedFollowing)).alias("canonical_email"))


def assignee_person_email(features: DataFrame, aliases: DataFrame) -> DataFrame:
    """Assignee name -> canonical person e-mail (alias map, else its own e-mail)."""
    a = features.groupBy("Assignee").agg(F.min(norm_email("AssigneeEmail")).alias("_email"))
    a = a.join(aliases, a["_email"] == aliases["alias_email"], "left")
    return a.select("Assignee", F.coalesce("canonical_email", "_email").alias("person_email"))


def person_metrics(assignee_metrics: DataFrame, features: DataFrame, aliases: DataFrame,
                   directory: DataFrame) -> DataFrame:
    """Assignee metrics collapsed per resolved person (sums; unweighted means)."""
    m = assignee_metrics.join(assignee_person_email(features, aliases), "Assignee", "left")
    g = m.groupBy("person_email").agg(
        F.min("Assignee").alias("_name"),
        F.sum("nb_tickets_assigned").cast("long").alias("nb_tickets_assigned"),
        F.sum("nb_tickets_deployed_person").cast("long").alias("nb_tickets_deployed"),
        rnd(F.avg("avg_lead_time_person")).alias("avg_lead_time"),
        rnd(F.avg("on_time_rate"), 1).alias("on_time_rate"))
    d = directory.select(F.col("email").alias("_de"), F.col("id").alias("person_id"), "nom",
                         "departement", "equipe")
    out = g.join(d, g["person_email"] == d["_de"], "left")
    return out.select("person_email", "person_id", F.coalesce("nom", "_name").alias("nom"),
                      "nb_tickets_assigned", "nb_tickets_deployed", "avg_lead_time", "on_time_rate",
                      "departement", "equipe")


def identity_overlap(features: DataFrame, commits: DataFrame, roster: DataFrame,
                     candidates: DataFrame) -> DataFrame:
    """Sizes and overlaps of the normalised people key sets."""
    git = commits.select(norm_email("email").alias("k")).filter(email_is_valid(F.col("k"))).distinct()
    jira = features.select(norm_email("AssigneeEmail").alias("k")).filter(email_is_valid(F.col("k"))).distinct()
    rost = roster.select(canon_name("name").alias("k")).filter(F.col("k").isNotNull()).distinct()
    names = candidates.select(canon_name("name").alias("k")).filter(F.col("k").isNotNull()).distinct()

    def n(df):
        return df.select(F.count(F.lit(1))).scalar()
    measures = [
        ("git_emails", n(git)), ("jira_emails", n(jira)),
        ("git_and_jira", n(git.join(jira, "k", "left_semi"))),
        ("git_only", n(git.join(jira, "k", "left_anti"))),
        ("jira_only", n(jira.join(git, "k", "left_anti"))),
        ("roster_names", n(rost)),
        ("roster_matched", n(rost.join(names, "k", "left_semi"))),
        ("roster_unmatched", n(rost.join(names, "k", "left_anti"))),
    ]
    base = features.sparkSession.range(1)
    out = None
    for name, v in measures:
        row = base.select(F.lit(name).alias("measure"), v.cast("long").alias("value"))
        out = row if out is None else out.unionByName(row)
    return out


def linked_accounts(history: DataFrame, commits: DataFrame) -> DataFrame:
    """All accounts of each person: author ids, e-mails, tracker accounts and names.

    Accounts that stand together in a commit or a status visit belong to one person, and so do all
    that a chain of such rows connects. ``person`` is the smallest e-mail among them, or the
    smallest account if there is none.
    """
    def account(kind: str, value: Column) -> Column:
        return F.when(F.trim(value) != "", F.struct(F.lit(kind).alias("kind"), value.alias("account")))

    def email(column: str) -> Column:
        e = norm_email(column)
        return account("email", F.when(email_is_valid(e), e))
    named = F.when(F.col("Assignee") != config.DEFAULT_ASSIGNEE, canon_name("Assignee"))
    rows = commits.select(F.array(account("author", F.col("author")), email("email")).alias("seen")).unionByName(
        history.select(F.array(email("AssigneeEmail"), account("tracker", F.col("AssigneeAccountID")), account("name", named)).alias("seen")))
    rows = rows.select(F.array_compact("seen").alias("seen")).where(F.size("seen") > 0).distinct()
    # Every account of a row is joined to the row's first one; the first one also to itself.
    edges = staged(rows.select(F.col("seen")[0].alias("b"), F.explode("seen").alias("a")).distinct(), "accounts")
    roots = connected_components(edges)
    members = (edges.select(F.col("a").alias("node")).distinct().join(roots, "node", "left")
               .select("node.*", F.coalesce("root", "node").alias("root")))
    people = members.groupBy("root").agg(
        F.coalesce(F.min(F.when(F.col("kind") == "email", F.col("account"))), F.min("account")).alias("person"), F.count(F.lit(1)).alias("accounts"))
    return members.join(people, "root").select("kind", "account", "person", "accounts")


def similar_people(typed: DataFrame, directory: DataFrame) -> DataFrame:
    """The person most likely meant by each ``typed_name``, a canonical name that may hold up to two typing errors.

    ``email`` is the nearest person's (ties: the first name), ``distance`` the number of errors and ``rivals`` the other people
    at that distance. Names like nobody's have no e-mail and no distance.
    """
    people = directory.select(canon_name("nom").alias("known_name"), "email")
    pairs = similar_texts(typed.select("typed_name"), people.select("known_name")).join(people, "known_name")
    best = pairs.groupBy("typed_name", "distance").agg(
        F.min(F.struct("known_name", "email")).alias("first"), (F.count(F.lit(1)) - 1).alias("rivals"))
    best = best.groupBy("typed_name").agg(F.min(F.struct("distance", "first", "rivals")).alias("best"))
    return typed.join(best, "typed_name", "left").select(
        *typed.columns, F.col("best.first.email").alias("email"), F.col("best.distance").alias("distance"),
        F.coalesce("best.rivals", F.lit(0)).cast("long").alias("rivals"))
