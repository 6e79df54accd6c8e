"""Batch readers for the landed input tables (one Parquet dataset per table).

Each reader selects only the columns its callers need, so the Parquet scan's
ReadSchema stays narrow; filters written after the read are pushed into the
scan by Catalyst.
"""

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Server-log lines: line_id, file_name, arrived_at, line_no, line."""
    return read_table(spark, tables_dir, "log_lines")


def txn_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction CSV lines: line_id, file_name, arrived_at, line_no, text."""
    return read_table(spark, tables_dir, "txn_lines")


def shoppers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer dimension, all text: customerId, customerName."""
    return read_table(spark, tables_dir, "shoppers")


def topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message-topic records in the shape a Kafka source delivers them."""
    return read_table(spark, tables_dir, "topic_messages")
