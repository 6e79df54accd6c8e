"""Live transaction enrichment and the latest-version transaction table."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shopflow.operators.transactions import enrich
from shopflow.streaming import sinks, sources


def read_shoppers_csv(spark: SparkSession, path: str):
    """The shopper dimension from its CSV file with a header; every column stays text."""
    return spark.read.option("header", True).schema("customerId STRING, customerName STRING").csv(path)


def start_enrichment(spark: SparkSession, txn_dir: str, shoppers, out_dir: str, checkpoint: str,
                     trigger=None, **source_opts):
    """Join arriving transaction files to the static shopper table and append the rows.

    ``shoppers`` is a batch DataFrame read apart from the transaction folder
    (for example with ``read_shoppers_csv``).
    """
    return enrich_arriving(sources.txn_file_stream(spark, txn_dir, **source_opts), shoppers, out_dir, checkpoint, trigger)


def enrich_arriving(transactions, shoppers, out_dir: str, checkpoint: str, trigger=None):
    """Append the shopper's name to each row of a transaction stream that has a known customer."""
    return sinks.append_to_folder(enrich(transactions, shoppers), out_dir, checkpoint, trigger=trigger)


def start_transaction_upsert(spark: SparkSession, txn_dir: str, table_dir: str, checkpoint: str,
                             trigger=None, **source_opts):
    """Merge every arriving file into a table keyed by transactionId, later versions winning."""
    rows = sources.txn_file_stream(spark, txn_dir, **source_opts).where(F.col("transactionId").isNotNull())

    def write(batch, batch_id):
        # A part of a file is read in order, so this number puts its lines in order.
        lines = batch.select("transactionId", "customerId", "itemId", "amountId", "file_name", "arrived_at",
                             F.col("block_start").alias("_part"), F.monotonically_increasing_id().alias("_line"))
        sinks.merge_batch(lines, batch_id, table_dir, "transactionId", order_by=["arrived_at", "file_name", "_part", "_line"])

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
