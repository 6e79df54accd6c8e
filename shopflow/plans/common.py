"""Shared inputs of the jobs: decoded log lines and typed transactions."""

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import batches, logs, transactions
from shopflow.sources import tables


def decoded_logs(spark: SparkSession, tables_dir: str, timed: bool = True) -> DataFrame:
    return logs.decode_lines(tables.log_lines(spark, tables_dir), timed=timed)


def log_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The micro-batches a live stream would read the log lines in."""
    return batches.arrival_batches(tables.log_lines(spark, tables_dir))


def typed_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transactions.typed_transactions(tables.txn_lines(spark, tables_dir))
