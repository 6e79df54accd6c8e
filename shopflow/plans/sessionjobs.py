"""Session jobs: replayed live-tracker changelogs, expiry, and event-time backfill."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.times import seconds_between, utc_date
from shopflow.operators import carts, sessions
from shopflow.plans.common import decoded_logs, log_arrivals


def session_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changelog of the live session tracker, one row per touched customer and batch."""
    return sessions.session_changelog(decoded_logs(spark, tables_dir, timed=False), log_arrivals(spark, tables_dir))


def session_expiry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the tracker fed everything at once and then left idle past its timeout."""
    return sessions.session_expiry(decoded_logs(spark, tables_dir, timed=False))


def session_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest session state per customer after merging every changelog batch."""
    latest = carts.latest_per_key(session_updates(spark, tables_dir), "CustomerId")
    return latest.select("CustomerId", "totalEvents", "LoggedIn", F.col("batch_id").alias("last_batch_id"))


def sessions_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event-time sessions of the whole log: logout or a 5-minute gap ends one."""
    return sessions.sessionize(decoded_logs(spark, tables_dir))


def session_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50/90/99th percentiles of session size and duration."""
    qs = [0.5, 0.9, 0.99]
    s = sessions_backfill(spark, tables_dir).select(
        F.col("totalEvents").cast("double").alias("e"),
        seconds_between(F.col("session_end"), F.col("session_start")).alias("d"),
    )
    agg = s.agg(
        F.percentile_approx("e", qs, 10000).alias("events"),
        F.percentile_approx("d", qs, 10000).alias("duration_seconds"),
    )
    return agg.select(
        F.inline(
            F.arrays_zip(
                F.array(*[F.lit(q) for q in qs]).alias("quantile"),
                F.col("events").alias("events"),
                F.col("duration_seconds").alias("duration_seconds"),
            )
        )
    )


def session_stats_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions, customers, events and logouts per UTC day of session start."""
    return (
        sessions_backfill(spark, tables_dir)
        .groupBy(utc_date(F.col("session_start")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_distinct("CustomerId").alias("customers"),
            F.sum("totalEvents").cast("bigint").alias("events"),
            F.count(F.when(F.col("LoggedOut"), 1)).alias("logged_out"),
        )
        .withColumn("avg_events", F.col("events") / F.col("sessions"))
        .select("day", "sessions", "customers", "events", "avg_events", "logged_out")
    )


def event_time_sessions_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-based event-time sessions per customer over the whole log.

    The batch form of the live session-window stream: a session is a run of
    a customer's events with no gap over 5 minutes; its window ends 5
    minutes after its last event, as Spark's session windows do.
    """
    gap = sessions.IDLE_LIMIT_SECONDS
    rows = sessions.sessionize(decoded_logs(spark, tables_dir), idle_limit_seconds=gap, logout_ends=False)
    return rows.select(
        "CustomerId",
        F.struct(
            F.col("session_start").alias("start"),
            (F.col("session_end") + F.expr(f"INTERVAL {gap} SECONDS")).alias("end"),
        ).alias("session_window"),
        F.col("totalEvents").alias("events"),
    )
