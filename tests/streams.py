"""Helpers that land made-up input files for streaming tests, one file per batch."""

import datetime as dt
import json
import os


def log_line(ts, customer, kind, product, price, source="www.shop.example"):
    """A made-up server-log line."""
    body = None if kind is None else {kind: {"ProductId": f"{product}_PId", "Price": price}}
    return json.dumps({"timestamp": ts, "CustomerId": f"{customer}_CId", "EventType": body, "Source": source})


# Five batches of made-up events: two customers fill their carts, one of them
# logs out in a line that comes two batches late, and two others look around.
DAY = "11:02:2023"
TRACE = [
    [(f"{DAY} 9:15:02", 41, "AddToCart", 5, 10), (f"{DAY} 9:15:08", 52, "AddToCart", 6, 3)],
    [(f"{DAY} 9:15:09", 41, "AddToCart", 7, 20), (f"{DAY} 9:15:21", 41, "ProductView", 9, 99),
     (f"{DAY} 9:15:22", 52, "AddToCart", 5, 10), (f"{DAY} 9:15:24", 52, "AddToCart", 8, 2)],
    [(f"{DAY} 9:16:40", 41, "AddToCart", 5, 11), (f"{DAY} 9:16:41", 52, "AddToCart", 6, 3)],
    [(f"{DAY} 9:15:21", 41, "AddToCart", 6, 4, "LoggedOut"), (f"{DAY} 9:17:03", 52, "AddToCart", 9, 50)],
    [(f"{DAY} 14:30:12", 63, "ProductView", 2, 8), (f"{DAY} 13:05:47", 64, "ProductView", 3, 9)],
]

BASE = dt.datetime(2023, 2, 11, 15, 0, 0)


def trace_lines():
    return [[log_line(*e) for e in batch] for batch in TRACE]


def land(folder, batch_no, lines, suffix=".json"):
    """Write one batch file with a modification time that orders it after earlier ones."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"batch-{batch_no:04d}{suffix}")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    stamp = (BASE + dt.timedelta(minutes=5 * batch_no)).timestamp()
    os.utime(path, (stamp, stamp))
    return path


def as_table(spark, batches):
    """The same lines as a log_lines-shaped batch table (one arrival per batch)."""
    rows = []
    line_id = 0
    for b, lines in enumerate(batches):
        for n, line in enumerate(lines, start=1):
            rows.append((line_id, f"batch-{b:04d}.json", BASE + dt.timedelta(minutes=5 * b), n, line))
            line_id += 1
    return spark.createDataFrame(rows, "line_id BIGINT, file_name STRING, arrived_at TIMESTAMP, line_no INT, line STRING")


def run_once(query):
    """Wait for an available-now query to finish and surface its failure."""
    query.awaitTermination(300)
    if query.exception() is not None:
        raise query.exception()
