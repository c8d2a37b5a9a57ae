import datetime as dt

from pyspark.sql import functions as F

from deliverylens.functions.numeric import rnd
from deliverylens.functions.periods import calendar_week_label, iso_week_label, week_start
from deliverylens.functions.text import canon_name, email_is_valid, norm_email, ticket_key_in, type_norm
from deliverylens.functions.timeparse import parse_due_date, parse_timestamp


def test_timestamp_layouts(spark):
    rows = [
        ("2024-05-11 08:09:30", dt.datetime(2024, 5, 11, 8, 9, 30)),
        ("2024-05-13T10:21:16.160", dt.datetime(2024, 5, 13, 10, 21, 16, 160000)),
        ("2024-07-20T08:43:34.606176+02:00", dt.datetime(2024, 7, 20, 8, 43, 34, 606176)),
        ("2023-03-27T21:08:12Z", dt.datetime(2023, 3, 27, 21, 8, 12)),
        (" 2024-05-08T21:37:58+01:00 ", dt.datetime(2024, 5, 8, 21, 37, 58)),
        ("08/05/2024 21:37", dt.datetime(2024, 5, 8, 21, 37)),
        ("23/01/2025", dt.datetime(2025, 1, 23)),
        ("2024/10/19", dt.datetime(2024, 10, 19)),
        ("2024-10-19", dt.datetime(2024, 10, 19)),
        ("2024-02-30", None), ("N/A", None), ("", None), (None, None),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "s string")
    got = [r[0] for r in df.select(parse_timestamp("s")).collect()]
    assert got == [r[1] for r in rows]


def test_due_date_layouts(spark):
    df = spark.createDataFrame([("2024/12/11",), ("2025-06-02",), ("26/09/2025",), ("",), (None,)], "s string")
    got = [r[0] for r in df.select(parse_due_date("s")).collect()]
    assert got == [dt.datetime(2024, 12, 11), dt.datetime(2025, 6, 2), dt.datetime(2025, 9, 26), None, None]


def test_round_half_up_on_written_decimals(spark):
    df = spark.createDataFrame([(140.515,), (1.005,), (2.675,), (-0.125,)], "x double")
    assert [r[0] for r in df.select(rnd("x")).collect()] == [140.52, 1.01, 2.68, -0.13]


def test_week_labels_mix_calendar_year_and_iso_week(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 30),), (dt.date(2021, 1, 1),)], "d date")
    r = df.select(calendar_week_label("d"), iso_week_label("d"), week_start("d")).collect()
    assert tuple(r[0]) == ("2024-W01", "2025-W01", dt.date(2024, 12, 30))
    assert tuple(r[1]) == ("2021-W53", "2020-W53", dt.date(2020, 12, 28))


def test_ticket_key_is_unanchored_and_case_sensitive(spark):
    df = spark.createDataFrame([("Fix UTF-8 in MBC-45",), ("PAY-1 and APAY-2",), ("pay-3 lower",), (None,)], "t string")
    assert [r[0] for r in df.select(ticket_key_in("t")).collect()] == ["UTF-8", "PAY-1", None, None]


def test_email_normalisation_and_validity(spark):
    # Addresses made up for the test.
    rows = [' "A.B@North.example" ', "unknown@bank.tn", "x@nodot", "é@a.example", "a<b@c.example", "ok@d.example"]
    df = spark.createDataFrame([(r,) for r in rows], "e string").select(norm_email("e").alias("e"))
    got = [r[0] for r in df.select(email_is_valid(F.col("e"))).collect()]
    assert got == [True, False, False, False, False, True]


def test_canon_name_sorts_words_and_folds_accents(spark):
    df = spark.createDataFrame([("Tômek  Bralin",), ("BRALIN Tomek",), ("jean-paul.dupont",), ("   ",)], "n string")
    got = [r[0] for r in df.select(canon_name("n")).collect()]
    assert got == ["bralin tomek", "bralin tomek", "dupont jean paul", None]


def test_type_norm(spark):
    df = spark.createDataFrame([("Tâche",), ("Sous-tâche",), ("Bug",), ("bug",), ("Epic",), (None,)], "t string")
    assert [r[0] for r in df.select(type_norm("t")).collect()] == ["Task", "Task", "Bug", "Autre", "Epic", "Autre"]
