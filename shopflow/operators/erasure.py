"""Erasure of customers who asked for it from the shop's stored tables.

Each function gives the rows of one table as ``row`` and the customer numbers
that a row belongs to as ``subjects``.  Nearly every row belongs to one customer
at most; only a broken log line may name several.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions import csvtext as ct
from shopflow.operators import logs

#: What follows a customer's number in the logs.
LOG_SUFFIX = "_CId"


def shopper_subjects(shoppers: DataFrame) -> DataFrame:
    return shoppers.select(F.struct("*").alias("row"), F.array("customerId").alias("subjects"))


def transaction_subjects(lines: DataFrame) -> DataFrame:
    """Transaction lines by customer number without the spaces around it; headers and empty lines belong to nobody."""
    number = F.trim(ct.split_fields(F.col("text"))["customerId"])
    return lines.select(F.struct("*").alias("row"), F.array(F.when((F.col("line_no") != 1) & (F.col("text") != ""), number)).alias("subjects"))


def log_subjects(lines: DataFrame) -> DataFrame:
    """Log lines by their customer; a line that is no JSON object belongs to all customers it names in double quotes."""
    decoded = logs.decode_lines(lines.select(F.struct("*").alias("row"), "line"), timed=False)
    number = F.when(F.endswith("CustomerId", F.lit(LOG_SUFFIX)), F.expr(f"left(CustomerId, length(CustomerId) - {len(LOG_SUFFIX)})"))
    # The closing quote may open the next text.
    quoted = F.regexp_extract_all("line", F.lit(f'"([^"]*){LOG_SUFFIX}(?=")'), F.lit(1))
    return decoded.select("row", F.when(F.col("is_json"), F.array(number)).otherwise(F.array_distinct(quoted)).alias("subjects"))


def remaining(table: DataFrame, requests: DataFrame) -> DataFrame:
    """The rows that belong to none of the customers in ``requests``, with their own columns."""
    several = F.coalesce(F.size("subjects") > 1, F.lit(False))
    customers = requests.select(F.col("customerId").alias("subject"))
    one = table.where(~several).select("row", F.get("subjects", F.lit(0)).alias("subject")).join(customers, "subject", "left_anti").select("row")
    # Equal rows belong to the same customers, so a row stands for its copies.
    many = table.where(several)
    named = many.select("row", F.explode("subjects").alias("subject")).join(customers, "subject", "left_semi").select("row")
    left = many.select("row", F.to_json("row").alias("key")).join(named.select(F.to_json("row").alias("key")), "key", "left_anti").select("row")
    return one.union(left).select("row.*")


def receipts(requests: DataFrame, **tables: DataFrame) -> DataFrame:
    """One row per request with the number of rows that each table held of the customer."""
    requests = requests.select("customerId").where("customerId IS NOT NULL").distinct()
    counts = [
        table.select(F.explode("subjects").alias("customerId")).groupBy("customerId").agg(F.count(F.lit(1)).alias(name))
        for name, table in tables.items()
    ]
    found = reduce(lambda rows, count: rows.join(count, "customerId", "left"), counts, requests)
    return found.select("customerId", *(F.coalesce(name, F.lit(0)).alias(name) for name in tables))
