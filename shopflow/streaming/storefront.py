"""The storefront job: sessions, the add-to-cart feed and running carts from one log folder."""

import time

from pyspark.sql import SparkSession

from shopflow.streaming.carts import start_cart_updates
from shopflow.streaming.logjobs import start_add_to_cart_feed
from shopflow.streaming.sessions import IDLE_TIMEOUT_MS, start_session_updates

POLL_SECONDS = 0.5


def start_storefront(spark: SparkSession, log_dir: str, out_root: str, checkpoint_root: str,
                     idle_timeout_ms: int | None = IDLE_TIMEOUT_MS, trigger=None):
    """Start the three outputs, each with its own checkpoint; returns the queries by name."""
    return {
        "sessions": start_session_updates(spark, log_dir, f"{out_root}/sessions", f"{checkpoint_root}/sessions",
                                          idle_timeout_ms=idle_timeout_ms, trigger=trigger),
        "feed": start_add_to_cart_feed(spark, log_dir, f"{out_root}/feed", f"{checkpoint_root}/feed",
                                       trigger=trigger),
        "carts": start_cart_updates(spark, log_dir, f"{out_root}/carts", f"{checkpoint_root}/carts",
                                    trigger=trigger),
    }


def run_until_any_fails(queries: dict, timeout_s: float | None = None) -> None:
    """Wait until all outputs have ended; when one fails, stop the others and raise its failure.

    Outputs that are still running after ``timeout_s`` seconds are stopped.
    """
    deadline = None if timeout_s is None else time.monotonic() + timeout_s
    failed = []
    while not failed and any(q.isActive for q in queries.values()) and (deadline is None or time.monotonic() < deadline):
        time.sleep(POLL_SECONDS)
        failed = [name for name, q in queries.items() if q.exception() is not None]
    failed = failed or [name for name, q in queries.items() if q.exception() is not None]
    for q in queries.values():
        if q.isActive:
            q.stop()
    if failed:
        raise RuntimeError(f"storefront output {failed[0]} failed") from queries[failed[0]].exception()
