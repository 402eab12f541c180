import datetime as dt

from pyspark.sql import functions as F

from wholesail.functions.dates import CRM_DATE_FORMATS, calendar_features, parse_date, parse_timestamp
from wholesail.functions.text import clean_string, normalize_text
from wholesail.plans.gold import calendar_attributes


def test_clean_string(spark):
    df = spark.createDataFrame([(" a ",), ("  ",), (None,), ("A b",)], "s string")
    assert [r[0] for r in df.select(clean_string("s")).collect()] == ["a", None, None, "A b"]


def test_parse_date_crm_formats(spark):
    df = spark.createDataFrame([("03/04/2022",), ("2022/04/03",), ("03-04-2022",), ("31/02/2022",),
                                (" 2022-04-03",), ("3/4/2022",)], "s string")
    got = [r[0] for r in df.select(parse_date("s", CRM_DATE_FORMATS)).collect()]
    assert got == [dt.date(2022, 4, 3), dt.date(2022, 4, 3), None, None, None, None]


def test_parse_timestamp_all_formats(spark):
    df = spark.createDataFrame([("02-06-2023 11:20:06",), ("2023/06/02 11:20:06",), ("2023-06-02T11:20:06",)],
                               "s string")
    got = [r[0] for r in df.select(parse_timestamp("s")).collect()]
    assert got == [dt.datetime(2023, 6, 2, 11, 20, 6), dt.datetime(2023, 6, 2, 11, 20, 6), None]


def test_normalize_text_keeps_accents_and_double_spaces(spark):
    df = spark.createDataFrame([(" Pão-de-Ló, 1kg ",), (None,)], "s string")
    assert [r[0] for r in df.select(normalize_text("s")).collect()] == ["pão de ló  1kg", ""]


def test_calendar_month_start_end_and_weekdays(spark):
    days = [dt.date(2024, 1, d) for d in (5, 6, 7, 24, 25)]
    df = spark.createDataFrame([(d,) for d in days], "calendar_date date")
    rows = {r.calendar_date: r for r in df.select("calendar_date", *calendar_attributes()).collect()}
    assert rows[dt.date(2024, 1, 5)].is_month_start and not rows[dt.date(2024, 1, 5)].is_month_end
    assert not rows[dt.date(2024, 1, 6)].is_month_start and not rows[dt.date(2024, 1, 6)].is_month_end
    assert not rows[dt.date(2024, 1, 24)].is_month_end and rows[dt.date(2024, 1, 25)].is_month_end
    sunday = rows[dt.date(2024, 1, 7)]
    assert sunday.day_of_week == 7 and sunday.day_name == "Domingo" and sunday.is_weekend
    feats = calendar_features(df.where(F.col("calendar_date") == dt.date(2024, 1, 7)), "calendar_date").first()
    assert feats.weekday == 1 and feats.is_weekend == 1
