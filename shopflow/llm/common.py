"""What the corpus operators share: reading documents, and tables kept between steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.config import fresh_state_dir

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, with a null text read as an empty one."""
    return docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def shared_folder(spark: SparkSession) -> str:
    """A new path in the cluster's shared checkpoint folder."""
    return fresh_state_dir(spark, "corpus")


def kept(df: DataFrame) -> DataFrame:
    """The rows written once to the shared folder and read back.

    Later steps then start from files that outlive any executor, instead of
    computing the rows again.
    """
    path = shared_folder(df.sparkSession)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
