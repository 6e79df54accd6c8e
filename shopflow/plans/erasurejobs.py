"""Takes customers out of the stored tables when they ask for it."""

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import erasure
from shopflow.sources import tables
from shopflow.streaming.sinks import write_once


def erase_customers(spark: SparkSession, tables_dir: str, requests: DataFrame, table_dir: str) -> DataFrame:
    """Write the shopper list, logs and transaction files without the customers in ``requests``.

    ``requests`` has a ``customerId`` per customer.  Each table goes to its own
    folder of ``table_dir``, which belongs to these requests alone; all other
    rows stay as they are.  After a stopped run, run the job again on the same
    folder: finished tables stay, and the others are written.  No copy of a
    removed row is kept there.  The tables in ``tables_dir`` are only read;
    their owner puts the new ones in their place.

    Returns a receipt for each customer: how many rows left each table.
    """
    found = {
        "shoppers": erasure.shopper_subjects(tables.shoppers(spark, tables_dir)),
        "log_lines": erasure.log_subjects(tables.log_lines(spark, tables_dir)),
        "txn_lines": erasure.transaction_subjects(tables.txn_lines(spark, tables_dir)),
    }
    for name, table in found.items():
        write_once(erasure.remaining(table, requests), f"{table_dir}/{name}")
    return erasure.receipts(requests, shopper_rows=found["shoppers"], log_lines=found["log_lines"], txn_lines=found["txn_lines"])
