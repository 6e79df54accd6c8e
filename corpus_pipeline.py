"""Turns raw documents into packed training sequences, one stage after the other."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import decontaminate, linededup, nearjoin, packing, quality
from shopflow.llm.common import kept, read_table
from shopflow.llm.labelled import examples
from shopflow.llm.tokens import default_vocabulary


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a classifier, trained on the labelled ones among them, accepts."""
    return quality.accepted(docs, quality.train(examples(spark, tables_dir, "quality", docs)))


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents without the lines that they share with earlier ones."""
    found = linededup.drop_recurring_lines(docs).drop("dropped_lines")
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return nearjoin.drop_near_duplicates(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return decontaminate.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token ids in training sequences."""
    return packing.pack_documents(docs, default_vocabulary())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_recurring_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_copies),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each reads what the one before has written."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = kept(stage(spark, docs, tables_dir))
    return docs
