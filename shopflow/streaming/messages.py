"""Live message decoding and the compacted per-key table."""

from pyspark.sql import functions as F

from shopflow.operators.messages import decode_messages
from shopflow.functions import messages as fm
from shopflow.streaming import sinks


def start_message_decode(records, out_dir: str, checkpoint: str, trigger=None):
    """Decode each record of a topic stream into Name, Salary, Age and append it.

    ``records`` is a streaming frame with binary ``key`` and ``value`` (a
    Kafka source, or topic records landed as files); committed offsets live
    in the checkpoint, so a restart decodes no record twice.
    """
    return sinks.append_to_folder(decode_messages(records), out_dir, checkpoint, trigger=trigger)


def start_latest_per_key(records, table_dir: str, checkpoint: str, trigger=None):
    """Merge each micro-batch into a table keyed by key; a null value deletes the key."""
    rows = records.where(F.col("key").isNotNull())

    def write(batch, batch_id):
        m = fm.decode(F.col("value"))
        shaped = batch.select(
            F.col("key").cast("string").alias("key"),
            m["Name"].alias("Name"), m["Salary"].alias("Salary"), m["Age"].alias("Age"),
            "partition", "offset", "timestamp", F.col("value").isNull().alias("_deleted"),
        )
        sinks.merge_batch(shaped, batch_id, table_dir, "key", deleted="_deleted", order_by=["offset"])

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
