"""Row counts of the three storefront outputs (sessions, feed, carts) over the whole log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.plans import cartjobs, logjobs, sessionjobs


def storefront_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total rows each storefront output emits over the whole stream."""
    outputs = [
        ("sessions", sessionjobs.session_updates(spark, tables_dir)),
        ("feed", logjobs.add_to_cart_feed(spark, tables_dir)),
        ("carts", cartjobs.cart_updates_totals(spark, tables_dir)),
    ]
    counted = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output"), "rows")
        for name, df in outputs
    ]
    return counted[0].unionByName(counted[1]).unionByName(counted[2])
