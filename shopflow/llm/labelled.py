"""Labelled documents to learn from, and the rows held out to test what was learnt."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.common import read_table, texts

#: A model learns from about this many labelled documents at most.
EXAMPLES = 6000
FOLDS = 5


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the fifth that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def examples(spark: SparkSession, tables_dir: str, label: str, docs: DataFrame | None = None, most: int = EXAMPLES) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of an even sample of the labelled documents to learn from."""
    labels = read_table(spark, tables_dir, "labels").where(F.col(label).isNotNull() & ~held_out())
    labels = labels.select("doc_id", F.col(label).cast("int").alias("label"))
    share = min(1.0, most / max(1, labels.count()))
    sample = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    docs = read_table(spark, tables_dir, "documents") if docs is None else docs
    # The sample is at most some thousand pairs of numbers.
    return texts(docs).join(F.broadcast(sample), "doc_id")
