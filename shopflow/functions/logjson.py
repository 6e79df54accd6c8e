"""Column expressions that decode one server-log JSON line.

A log line is an object ``{timestamp, CustomerId, EventType, Source}``.
``EventType`` is a tagged union: an object whose single key names the kind
of event (``AddToCart``, ``ProductView``, ``Purchase``, ...) and whose value
is that kind's payload.  A logout is not a kind: it is the exact value
``LoggedOut`` in ``Source``.

All decoding uses ``from_json`` so it stays in the JVM and Catalyst can prune
fields a query does not use.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kinds of event the shop's jobs know by name.
ADD_TO_CART = "AddToCart"
PRODUCT_VIEW = "ProductView"
PURCHASE = "Purchase"
KNOWN_KINDS = (ADD_TO_CART, PRODUCT_VIEW, PURCHASE)

# The exact Source value that marks the end of a customer's login.
LOGOUT_MARKER = "LoggedOut"

# A line is read as the first element of an array that this object ends, so that
# text after the line's object is seen too.
_END = '{"_end":"1"}'
ENVELOPE_SCHEMA = "ARRAY<STRUCT<timestamp: STRING, CustomerId: STRING, EventType: STRING, Source: STRING, _end: STRING>>"
# Payload fields read as text: numbers keep their digits, strings their content.
PAYLOAD_TEXT_SCHEMA = (
    "AddToCart STRUCT<ProductId: STRING, Price: STRING>, "
    "ProductView STRUCT<ProductId: STRING, Price: STRING>, "
    "Purchase ARRAY<STRUCT<ProductId: STRING, Price: STRING, Quantity: STRING>>"
)
# Payload prices read as numbers: a quoted price reads as null.
PAYLOAD_NUMBER_SCHEMA = (
    "AddToCart STRUCT<ProductId: STRING, Price: DOUBLE>, "
    "ProductView STRUCT<ProductId: STRING, Price: DOUBLE>"
)
GENERIC_PAYLOAD_SCHEMA = "ProductId STRING, Price DOUBLE"

DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_TEXT = r"^[+-]?[0-9]+$"
MONEY = "decimal(38,2)"
EXACT = "decimal(24,6)"


def parsed(line: Column) -> Column:
    """The JSON objects of a line, keeping EventType as JSON text, and the object that ends them."""
    return F.from_json(F.concat(F.lit("["), line, F.lit(f",{_END}]")), ENVELOPE_SCHEMA)


def envelope(found: Column) -> Column:
    """The envelope of a parsed line, or null unless the line was one complete JSON object and nothing else."""
    return F.when((F.size(found) == 2) & (found[1]["_end"] == "1"), found[0])


def finite(number: Column) -> Column:
    """The number, or null for the texts ``NaN`` and ``Infinity``, which JSON readers take for numbers."""
    return F.when(F.abs(number) < F.lit(float("inf")), number)


def event_kind(event_type: Column) -> Column:
    """The single key of the EventType object, or null when it is not such an object."""
    keys = F.json_object_keys(event_type)
    return F.when(F.size(keys) == 1, keys.getItem(0))


def is_logout(source: Column) -> Column:
    """Exact logout marker test; null or malformed sources are not logouts."""
    return F.coalesce(source == F.lit(LOGOUT_MARKER), F.lit(False))


def payload_text(event_type: Column) -> Column:
    return F.from_json(event_type, PAYLOAD_TEXT_SCHEMA)


def payload_numbers(event_type: Column) -> Column:
    return F.from_json(event_type, PAYLOAD_NUMBER_SCHEMA)


def kind_payload(event_type: Column, kind: Column) -> Column:
    """ProductId text and numeric Price of the object payload under the event's kind."""
    body = F.from_json(event_type, "MAP<STRING, STRING>")
    return F.from_json(F.element_at(body, kind), GENERIC_PAYLOAD_SCHEMA)


def decimal_or_null(text: Column, dtype: str = EXACT) -> Column:
    """Exact decimal of a numeric text, or null when the text is not a decimal number."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(dtype))


def integer_or_null(text: Column) -> Column:
    """Integer value of digit text, or null when the text is not an integer."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def money(price: Column) -> Column:
    """A price as exact cents, so sums do not drift as doubles do."""
    return price.cast(MONEY)
