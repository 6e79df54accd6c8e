"""Where jobs keep durable state: checkpoints, and tables written between steps."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    A cluster must name one, as its machines cannot see each other's folders.
    A local session that names none gets a temporary folder, once.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder every executor can reach")
    return tempfile.mkdtemp(prefix="shopflow-")


def fresh_state_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def kept(df: DataFrame, purpose: str) -> DataFrame:
    """The rows written once to the shared folder and read back.

    For results that several later steps read: they start from files that
    outlive any executor, instead of computing the rows again.
    """
    path = fresh_state_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
