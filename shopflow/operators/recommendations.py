"""What customers may like next, from what they put in their carts and bought.

Every customer and every product gets a vector such that their product is near 1
for pairs that have met and near 0 for others, with the more weight the more
often a pair has met.  Alternating least squares finds them; Spark runs it over
blocks of customers and products.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.config import kept
from shopflow.functions import logjson as lj

RANK, REGULARISATION, PASSES = 10, 0.1, 20
TOP = 10
#: Products whose vectors are sent to all tasks at once, and customers scored at once.
PRODUCTS_AT_ONCE, CUSTOMERS_AT_ONCE = 50_000, 500
#: Products that customers are scored against first, and at most in one go.
FIRST_PRODUCTS, MOST_PRODUCTS = 256, 4096


def interactions(events: DataFrame) -> DataFrame:
    """``customer``, ``product``, how often they met (``times``) and whether the customer ``bought`` it."""
    added = F.array(lj.payload_numbers(F.col("EventType"))[lj.ADD_TO_CART]["ProductId"])
    bought = F.coalesce(lj.payload_text(F.col("EventType"))[lj.PURCHASE]["ProductId"], F.array().cast("array<string>"))

    def meetings(products, is_bought: bool):
        return F.transform(products, lambda product: F.struct(product.alias("product"), F.lit(is_bought).alias("bought")))

    met = events.where(F.col("CustomerId").isNotNull()).select(
        F.col("CustomerId").alias("customer"), F.inline(F.concat(meetings(added, False), meetings(bought, True))))
    return met.where(F.col("product").isNotNull()).groupBy("customer", "product").agg(
        F.count(F.lit(1)).alias("times"), F.bool_or("bought").alias("bought"))


def numbered(rows: DataFrame, name: str) -> DataFrame:
    """The distinct values of column ``name`` with a ``number`` each, counted from 0 without gaps."""
    ranges = kept(rows.select(name).distinct().repartitionByRange(name).withColumn("part", F.spark_partition_id()), f"{name}-numbers")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each range
    starts = ranges.groupBy("part").agg(F.count(F.lit(1)).alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("part").orderBy(name)) - 1
    return ranges.withColumn("within", within).join(starts, "part").select(name, (F.col("start") + F.col("within")).cast("int").alias("number"))


def taste_vectors(met: DataFrame, passes: int = PASSES) -> DataFrame:
    """``kind`` (customer or product), ``id``, ``number`` and ``vector`` of all that occur in ``interactions``."""
    names = {kind: kept(numbered(met, kind), f"{kind}-names") for kind in ("customer", "product")}
    rows = met.select("customer", "product", F.col("times").cast("float").alias("times"))
    for kind, numbers in names.items():
        rows = rows.join(numbers.withColumnRenamed("number", f"{kind}_number"), kind)
    kinds = {"customer": "userFactors", "product": "itemFactors"}
    none = "kind STRING, id STRING, number INT, vector ARRAY<DOUBLE>"
    rows = kept(rows.drop("customer", "product"), "interactions")
    if rows.isEmpty():
        return rows.sparkSession.createDataFrame([], none)
    model = ALS(rank=RANK, maxIter=passes, regParam=REGULARISATION, implicitPrefs=True, alpha=1.0, seed=1,
                userCol="customer_number", itemCol="product_number", ratingCol="times").fit(rows)
    found = [
        getattr(model, factors).withColumnRenamed("id", "number").join(names[kind], "number").select(
            F.lit(kind).alias("kind"), F.col(kind).alias("id"), "number", F.col("features").cast("array<double>").alias("vector"))
        for kind, factors in kinds.items()
    ]
    return found[0].unionByName(found[1])


def best_products(vectors: np.ndarray, bought: list, least: np.ndarray, numbers: np.ndarray, liked: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Customer, place of the product and liking for the ``top`` products of each customer, best first.

    ``numbers`` and ``liked`` are the products' numbers and vectors, the longest
    vectors first.  No liking exceeds the product of both lengths, so a customer
    is done once that is below the least of ``top`` likings found, or below
    ``least``.  Ties go to the lower number.
    """
    length, lengths = np.linalg.norm(vectors, axis=1) * (1 + 1e-9), np.linalg.norm(liked, axis=1)
    order = np.argsort(numbers)
    owner = np.repeat(np.arange(len(bought)), [0 if b is None else len(b) for b in bought])
    taken = np.concatenate([np.zeros(0, np.int64), *(b for b in bought if b is not None)]).astype(np.int64)
    place = order[np.minimum(np.searchsorted(numbers, taken, sorter=order), len(order) - 1)]
    owner, place = owner[numbers[place] == taken], place[numbers[place] == taken]
    likings, places = np.full((len(vectors), top), -np.inf), np.zeros((len(vectors), top), np.int64)
    at, size = 0, FIRST_PRODUCTS
    while at < len(liked):
        bound = np.maximum(least, likings[:, -1])
        left = np.flatnonzero(length * lengths[at] >= bound)
        if not len(left):
            break
        liking = vectors[left] @ liked[at : at + size].T
        row = np.full(len(vectors), -1)
        row[left] = np.arange(len(left))
        own = (place >= at) & (place < at + size) & (row[owner] >= 0)
        liking[row[owner[own]], place[own] - at] = -np.inf
        # Only what reaches the best so far, and the best of this block, competes.
        floor = bound[left]
        if liking.shape[1] > top:
            floor = np.maximum(floor, np.partition(liking, -top, axis=1)[:, -top])
        customer, product = np.nonzero((liking >= floor[:, None]) & (liking > -np.inf))
        customer = np.concatenate([np.repeat(np.arange(len(left)), top), customer])
        value = np.concatenate([likings[left].ravel(), liking[customer[len(left) * top :], product]])
        product = np.concatenate([places[left].ravel(), product + at])
        best = np.lexsort((numbers[product], -value, customer))
        customer = customer[best]
        rank = np.arange(len(best)) - np.searchsorted(customer, customer)
        best = best[rank < top]
        likings[left], places[left] = value[best].reshape(-1, top), product[best].reshape(-1, top)
        at, size = at + size, min(2 * size, MOST_PRODUCTS)
    customer, rank = np.nonzero(np.isfinite(likings))
    return customer, places[customer, rank], likings[customer, rank]


def recommend(vectors: DataFrame, met: DataFrame, top: int = TOP, products_at_once: int = PRODUCTS_AT_ONCE) -> DataFrame:
    """Each customer's ``top`` products of highest ``liking`` among those not bought yet, ranked.

    All customers are scored against the products with the longest vectors.
    Other blocks of products only see customers who may like one of theirs
    more.  The best of each block compete in the end.  Ties go to the product
    first in order.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    products = vectors.where("kind = 'product'").select("number", "id", "vector", length.alias("length"))
    bought = met.where("bought").join(products.select(F.col("id").alias("product"), "number"), "product").groupBy("customer").agg(
        F.collect_list("number").alias("bought"))
    customers = vectors.where("kind = 'customer'").select(F.col("id").alias("customer"), "vector", length.alias("length"))
    customers = kept(customers.join(bought, "customer", "left"), "tastes")
    context = vectors.sparkSession.sparkContext

    def best_of(block: list, customers: DataFrame) -> DataFrame:
        shared = context.broadcast((np.array([r.id for r in block], object), np.array([r.number for r in block]), np.array([r.vector for r in block])))  # products_at_once at most

        def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            names, numbers, liked = shared.value
            for frame in frames:
                for at in range(0, len(frame), CUSTOMERS_AT_ONCE):
                    part = frame[at : at + CUSTOMERS_AT_ONCE]
                    customer, place, liking = best_products(np.stack(part["vector"]), part["bought"].tolist(), part["least"].to_numpy(), numbers, liked, top)
                    yield pd.DataFrame({"CustomerId": part["customer"].to_numpy()[customer], "ProductId": names[place], "liking": liking})

        return customers.select("customer", "vector", "bought", "least").mapInPandas(score, "CustomerId string, ProductId string, liking double")

    longest = [F.desc("length"), F.asc("number")]
    block = products.orderBy(*longest).limit(products_at_once).collect()
    if not block:
        return vectors.sparkSession.createDataFrame([], "CustomerId STRING, rank INT, ProductId STRING, liking DOUBLE")
    found = best_of(block, customers.withColumn("least", F.lit(float("-inf"))))
    count = products.count()
    if count > len(block):
        found, last = kept(found, "likings"), block[-1]
        least = found.groupBy(F.col("CustomerId").alias("customer")).agg(F.when(F.count(F.lit(1)) >= top, F.min("liking")).alias("least"))
        customers = kept(customers.join(least, "customer", "left").fillna(float("-inf"), "least"), "tastes")
        others = products.where((F.col("length") < last.length) | (F.col("length") == last.length) & (F.col("number") > last.number))
        for first in range(0, count, products_at_once):
            if block := others.where(F.col("number").between(first, first + products_at_once - 1)).orderBy(*longest).collect():
                found = found.union(best_of(block, customers.where(F.col("length") * (block[0].length * (1 + 1e-9)) >= F.col("least"))))
    rank = F.row_number().over(Window.partitionBy("CustomerId").orderBy(F.desc("liking"), "ProductId"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("CustomerId", "rank", "ProductId", "liking")
