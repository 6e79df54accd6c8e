"""shopflow: clickstream and commerce analytics on Spark DataFrames.

The library turns raw web-shop inputs (JSON server-log lines, transaction CSV
lines, a shopper dimension and a message topic) into typed tables, traffic
counts, sessions, carts and transaction ledgers.  Every job is a DataFrame
plan: the same transforms run over a batch table or a Structured Streaming
source, and the streaming jobs have exact batch replays for backfills.
"""

__version__ = "0.1.0"
