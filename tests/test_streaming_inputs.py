"""Live transaction, message, typed-ingest and storefront jobs on small made-up files."""

import datetime as dt
import os

import pytest

from shopflow.operators import logs
from shopflow.streaming import  storefront
from shopflow.streaming import transactions as live_txn
from tests.streams import land, run_once, trace_lines

NOW = {"availableNow": True}

# Made-up transaction files: a byte-order mark, a quoted amount, junk ids and
# short and long lines, and a re-sent copy with a corrected amount.
TXN_FILES = [
    "﻿transactionId,customerId,itemId,amountId\n1,11,5,10.5\n2,12,x17,\"1,234.50\"\n\n3, 13,7,N/A\n4,14,8\n",
    "transactionId,customerId,itemId,amountId\n5,11,9,3,extra\n6,,2,4\n99999999999,12,1,1\n",
    "﻿transactionId,customerId,itemId,amountId\n1,11,5,12.25\n",
]
SHOPPERS = [("11", "Ann"), ("12", "Bo"), ("12", "Bob"), (None, "Nobody"), ("14", None)]


def _txn_table(spark):
    rows, line_id = [], 0
    for i, body in enumerate(TXN_FILES):
        for n, text in enumerate(body.split("\n")[:-1], start=1):
            rows.append((line_id, f"t{i}.csv", dt.datetime(2024, 3, 4, i), n, text))
            line_id += 1
    return spark.createDataFrame(rows, "line_id BIGINT, file_name STRING, arrived_at TIMESTAMP, line_no INT, text STRING")


# Made-up topic records: good, mistyped, wrong-case, truncated, tombstone.
RECORDS = [
    (b"emp-1", b'{"Name":"Ana","Age":30,"Salary":100.5}', 0, 0),
    (b"emp-2", b'{"Name":"Bo","Age":"thirty","Salary":"12"}', 1, 0),
    (b"emp-1", b'{"name":"Ana","age":31,"Salary":101}', 0, 1),
    (None, b'{"Name":"Cy","Age":40,"Salary":1}', 2, 0),
    (b"emp-3", b'{"Name":"Di"', 2, 1),
    (b"emp-2", None, 1, 1),
    (b"emp-4", b'{"Name":7,"Age":22,"Salary":3,"extra":true}', 3, 0),
]
RECORD_SCHEMA = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType INT"


def _records(spark, rows):
    ts = dt.datetime(2024, 3, 4)
    return spark.createDataFrame([(k, v, "staff-profiles", p, o, ts, 0) for k, v, p, o in rows], RECORD_SCHEMA)


def test_storefront_outputs_row_counts(spark, scratch_dir):
    logs_dir = os.path.join(scratch_dir, "logs")
    for b, batch in enumerate(trace_lines()):
        land(logs_dir, b, batch)
        queries = storefront.start_storefront(spark, logs_dir, f"{scratch_dir}/out", f"{scratch_dir}/ck",
                                              idle_timeout_ms=None, trigger=NOW)
        storefront.run_until_any_fails(queries, timeout_s=300)
    counts = {name: spark.read.parquet(f"{scratch_dir}/out/{name}").count() for name in ("sessions", "feed", "carts")}
    assert counts == {"sessions": 10, "feed": 9, "carts": 8}


def test_a_failing_output_stops_the_others(spark, scratch_dir):
    logs_dir = os.path.join(scratch_dir, "logs")
    land(logs_dir, 0, trace_lines()[0])

    def fail(batch, batch_id):
        raise ValueError("made up for this test")

    lines = spark.readStream.text(logs_dir)
    queries = {
        "good": lines.writeStream.format("noop").option("checkpointLocation", f"{scratch_dir}/ck/good").start(),
        "bad": lines.writeStream.foreachBatch(fail).option("checkpointLocation", f"{scratch_dir}/ck/bad").start(),
    }
    with pytest.raises(RuntimeError, match="bad"):
        storefront.run_until_any_fails(queries, timeout_s=120)
    assert not queries["good"].isActive


def test_enrichment_from_a_shopper_file(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/dim")
    with open(f"{scratch_dir}/dim/shoppers.csv", "w", encoding="utf-8") as fh:
        fh.write("customerId,customerName\n011,Ann\n12, Bo \n12,カナ\n,Nobody\n13,\n")
    shoppers = live_txn.read_shoppers_csv(spark, f"{scratch_dir}/dim/shoppers.csv")
    land(f"{scratch_dir}/txns", 0, ["transactionId,customerId,itemId,amountId", "1,011,5,2", "2,12,5,3", "3,11,5,4", "4,13,5,5"], ".csv")
    run_once(live_txn.start_enrichment(spark, f"{scratch_dir}/txns", shoppers, f"{scratch_dir}/out", f"{scratch_dir}/ck", trigger=NOW))
    found = spark.read.parquet(f"{scratch_dir}/out").select("transactionId", "customerName").collect()
    assert sorted(map(tuple, found), key=repr) == [(1, "Ann"), (2, " Bo "), (2, "カナ"), (4, None)]
