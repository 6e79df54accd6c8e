"""Event-time parsing of log time text, including the odd forms."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopflow.functions.times import parse_log_time, utc_date

CASES = [
    ("04:03:2024 7:05:09", dt.datetime(2024, 3, 4, 7, 5, 9)),
    ("4:3:2024 7:5:9", dt.datetime(2024, 3, 4, 7, 5, 9)),
    ("4:3:2024 7:05:09.5", dt.datetime(2024, 3, 4, 7, 5, 9, 500000)),
    ("04:03:2024 7:05:09.618311", dt.datetime(2024, 3, 4, 7, 5, 9, 618311)),
    ("29:02:2024 23:59:59", dt.datetime(2024, 2, 29, 23, 59, 59)),
    ("04:03:2024 24:00:00", None),
    ("30:02:2024 1:00:00", None),
    ("31:04:2024 1:00:00", None),
    ("04:03:2024 7:60:00", None),
    ("04:03:2024 7:05:60", None),
    ("004:03:2024 7:05:09", None),
    (" 04:03:2024 7:05:09", None),
    ("04:03:2024 7:05:09 ", None),
    ("04:03:2024 7:05:09.1234567", None),
    ("04:03:2024  7:05:09", None),
    ("2024-03-07T12:20:21", None),
    ("10/03/2024 0:30", None),
    ("N/A", None),
    ("", None),
    (None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_parse_log_time(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t, _ in CASES], "t STRING")
        got = df.select("t", F.unix_micros(parse_log_time(F.col("t"))).alias("us")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    epoch = dt.datetime(1970, 1, 1)
    want = {t: None if w is None else (w - epoch) // dt.timedelta(microseconds=1) for t, w in CASES}
    assert {r["t"]: r["us"] for r in got} == want


def test_utc_date_ignores_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        row = spark.createDataFrame([("4:3:2024 23:30:00",)], "t STRING").select(
            utc_date(parse_log_time(F.col("t"))).alias("d")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row["d"] == dt.date(2024, 3, 4)
