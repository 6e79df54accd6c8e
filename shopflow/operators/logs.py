"""Decoding and extraction over server-log lines.

Input frames carry one raw line per row in a ``line`` column, plus whatever
identifying columns the source has (``line_id``, ``file_name``,
``arrived_at``, ``line_no`` for the log table; file path and modification
time for a file stream).  Every operator here is a narrow projection or
filter, so it pipelines inside one whole-stage-codegen span, works the same
on a streaming frame, and needs no shuffle; only ``first_copies`` groups lines.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions import logjson as lj
from shopflow.functions.times import parse_log_time

ENVELOPE_FIELDS = ("timestamp", "CustomerId", "EventType", "Source")
# Exact type of purchase amounts (price times quantity).
AMOUNT = "decimal(38,12)"


def decode_lines(lines: DataFrame, line_col: str = "line", timed: bool = True) -> DataFrame:
    """Add the decoded envelope of each line.

    Adds ``timestamp``, ``CustomerId``, ``EventType`` (JSON text), ``Source``
    (all null for a line that is not one complete JSON object), ``is_json``,
    ``kind`` (the tagged union's key), ``is_logout`` and, if ``timed``,
    ``event_time``.
    """
    # The parsed line and the event time are each emitted by a one-row generator:
    # filters written later on decoded fields cannot be pushed below a Generate,
    # so each line is parsed exactly once.
    found = F.inline(F.array(F.struct(lj.parsed(F.col(line_col)).alias("_found"))))
    decoded = lines.select("*", found).withColumn("_env", lj.envelope(F.col("_found")))
    fields = [F.col("_env")[f].alias(f) for f in ENVELOPE_FIELDS]
    decoded = (
        decoded.select("*", *fields, F.col("_env").isNotNull().alias("is_json"))
        .drop("_env", "_found")
        .withColumn("kind", lj.event_kind(F.col("EventType")))
        .withColumn("is_logout", lj.is_logout(F.col("Source")))
    )
    if not timed:
        return decoded
    return decoded.select("*", F.inline(F.array(F.struct(parse_log_time(F.col("timestamp")).alias("event_time")))))


def first_copies(lines: DataFrame) -> DataFrame:
    """The first arrival of every distinct line text.

    ``min`` over (arrived_at, file_name, line_no) combines map-side, so a
    text repeated millions of times (an error page, a re-sent file) reaches
    the shuffle as one row per task.
    """
    first = F.min(F.struct("arrived_at", "file_name", "line_no", "line_id"))
    return lines.groupBy("line").agg(first.alias("f")).select("f.line_id", "f.file_name", "f.arrived_at", "line")


def passthrough(decoded: DataFrame) -> DataFrame:
    """The four envelope fields as text, one row per line."""
    return decoded.select(*ENVELOPE_FIELDS)


def envelope_rows(decoded: DataFrame) -> DataFrame:
    """Envelope fields plus the event kind and logout marker, keyed by line_id."""
    return decoded.select("line_id", "timestamp", "CustomerId", "Source", "kind", "is_logout")


def event_times(decoded: DataFrame) -> DataFrame:
    return decoded.select("line_id", "event_time")


def add_to_cart_text(decoded: DataFrame) -> DataFrame:
    """Add-to-cart events with a price, product and price lifted out as text."""
    cart = lj.payload_text(F.col("EventType"))[lj.ADD_TO_CART]
    return (
        decoded.withColumn("_cart", cart)
        .where(F.col("_cart.Price").isNotNull())
        .select(
            "timestamp", "CustomerId", "Source",
            F.col("_cart.ProductId").alias("ProductId"),
            F.col("_cart.Price").alias("Price"),
        )
    )


def add_to_cart_events(decoded: DataFrame, keep: tuple = ()) -> DataFrame:
    """Add-to-cart events that name a product, with a numeric price.

    ``Price`` is null when the payload's price is missing, null or quoted
    text.  Extra columns named in ``keep`` (for example ``event_time`` or
    ``arrived_at``) are carried along for downstream aggregation.
    """
    cart = lj.payload_numbers(F.col("EventType"))[lj.ADD_TO_CART]
    return (
        decoded.withColumn("_cart", cart)
        .where(F.col("_cart.ProductId").isNotNull())
        .select(
            "timestamp", "CustomerId", "Source",
            F.col("_cart.ProductId").alias("ProductId"),
            lj.finite(F.col("_cart.Price")).alias("Price"),
            *keep,
        )
    )


def add_to_cart_feed(decoded: DataFrame) -> DataFrame:
    return add_to_cart_events(decoded)


def purchase_arrays(decoded: DataFrame, keep: tuple = ()) -> DataFrame:
    """Lines whose EventType carries a (possibly empty) Purchase array."""
    items = lj.payload_text(F.col("EventType"))[lj.PURCHASE]
    return (
        decoded.withColumn("items", items)
        .where(F.col("items").isNotNull())
        .select("timestamp", "CustomerId", "Source", "items", *keep)
    )


def line_amount(items) -> "F.Column":
    """Exact sum of Price * Quantity over a Purchase array's numeric elements."""
    zero = F.lit(0).cast(AMOUNT)
    return F.aggregate(
        items,
        zero,
        lambda acc, it: (
            acc + F.coalesce(
                (lj.decimal_or_null(it["Price"]) * lj.decimal_or_null(it["Quantity"])).cast(AMOUNT), zero
            )
        ).cast(AMOUNT),
    )


def purchase_lines(decoded: DataFrame) -> DataFrame:
    """One row per purchased line item, all fields as text; empty arrays give none."""
    return purchase_arrays(decoded).select(
        "timestamp", "CustomerId", "Source", F.inline("items")
    ).select("timestamp", "CustomerId", "Source", "ProductId", "Price", "Quantity")


def typed_events(decoded: DataFrame) -> DataFrame:
    """Typed event rows for lines that are JSON objects.

    ``ProductId``/``Price`` come from the object payload under the event's
    kind (numeric prices only); ``items`` is the Purchase array's length.
    """
    payload = lj.kind_payload(F.col("EventType"), F.col("kind"))
    purchase = lj.payload_text(F.col("EventType"))[lj.PURCHASE]
    is_purchase = F.col("kind") == F.lit(lj.PURCHASE)
    return decoded.where(F.col("is_json")).select(
        "line_id",
        "event_time",
        "CustomerId",
        "Source",
        "kind",
        F.when(~is_purchase, payload["ProductId"]).alias("ProductId"),
        F.when(~is_purchase, payload["Price"]).alias("Price"),
        F.when(is_purchase & purchase.isNotNull(), F.size(purchase)).cast("int").alias("items"),
        "is_logout",
    )


def line_status(decoded: DataFrame) -> DataFrame:
    """Classify each line: the first reason it is unusable, or ``ok``."""
    status = (
        F.when(~F.col("is_json"), "malformed")
        .when(F.coalesce(F.col("CustomerId"), F.lit("")) == "", "no_customer")
        .when(F.col("event_time").isNull(), "bad_time")
        .when(F.json_object_keys(F.col("EventType")).isNull(), "no_kind")
        .when(~F.coalesce(F.col("kind").isin(*lj.KNOWN_KINDS), F.lit(False)), "unknown_kind")
        .otherwise("ok")
    )
    return decoded.withColumn("status", status)
