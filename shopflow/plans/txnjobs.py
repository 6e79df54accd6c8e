"""Transaction jobs: typed rows, enrichment, corrections, validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import batches, transactions
from shopflow.plans.common import typed_transactions
from shopflow.sources import tables


def transactions_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_transactions(spark, tables_dir)


def transactions_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transactions.enrich(typed_transactions(spark, tables_dir), tables.shoppers(spark, tables_dir))


def transactions_unmatched(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = transactions.unmatched(typed_transactions(spark, tables_dir), tables.shoppers(spark, tables_dir))
    return rows.select("file_name", "line_no", "transactionId", "customerId", "itemId", "amountId")


def transactions_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transactions.latest_versions(typed_transactions(spark, tables_dir))


def transaction_resends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transactions.resends(typed_transactions(spark, tables_dir))


def transaction_line_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transactions.line_status(tables.txn_lines(spark, tables_dir)).select("file_name", "line_no", "status")


def txn_file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = tables.txn_lines(spark, tables_dir)
    return transactions.file_manifest(raw, batches.arrival_batches(raw))


def shopper_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transactions.key_conflicts(tables.shoppers(spark, tables_dir))


def customer_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = transactions.latest_versions(typed_transactions(spark, tables_dir))
    return transactions.customer_spend(latest, tables.shoppers(spark, tables_dir)).select(
        "customerId", "transactions", "amount", "names"
    )


def item_sales_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transactions.item_totals(transactions.latest_versions(typed_transactions(spark, tables_dir)))


def shoppers_without_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transactions.shoppers_without_transactions(
        tables.shoppers(spark, tables_dir), typed_transactions(spark, tables_dir)
    )
