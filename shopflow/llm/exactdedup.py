"""Finds documents with identical texts through counting quotient filters.

Each task files the 64-bit fingerprints of its texts in counting quotient
filters: sorted remainders under their quotients, with how often each occurs.
Filters of the same section of fingerprints merge without loss.  Only texts
whose fingerprint counts more than one are then compared byte by byte.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.common import kept, read_table, texts

#: Sections of the fingerprints, merged apart; raise it for more than about ten billion documents.
SECTION_BITS = 8
QUOTIENT_BITS = 16
REMAINDER_BITS = 64 - QUOTIENT_BITS
REMAINDER_BYTES = REMAINDER_BITS // 8
FILTER_ROWS = 2_000_000

FILTER = "section int, quotients binary, runs binary, remainders binary, counts binary"


def build_filter(fingerprints: np.ndarray, counts: np.ndarray) -> dict:
    """The filter of distinct sorted unsigned fingerprints with their counts."""
    quotients, runs = np.unique((fingerprints >> np.uint64(REMAINDER_BITS)).astype("<u2"), return_counts=True)
    slots = fingerprints.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :REMAINDER_BYTES]
    return {"quotients": quotients.tobytes(), "runs": runs.astype("<u4").tobytes(),
            "remainders": slots.tobytes(), "counts": counts.astype("<u4").tobytes()}


def read_filter(row) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints and counts that a filter holds."""
    counts = np.frombuffer(row.counts, "<u4")
    slots = np.zeros((len(counts), 8), np.uint8)
    slots[:, :REMAINDER_BYTES] = np.frombuffer(row.remainders, np.uint8).reshape(-1, REMAINDER_BYTES)
    quotients = np.repeat(np.frombuffer(row.quotients, "<u2"), np.frombuffer(row.runs, "<u4"))
    return slots.view("<u8").ravel() | quotients.astype(np.uint64) << np.uint64(REMAINDER_BITS), counts.astype(np.int64)


def add_counts(fingerprints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sorted fingerprints with the sums of their counts."""
    order = np.argsort(fingerprints, kind="stable")
    fingerprints, counts = fingerprints[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], fingerprints[1:] != fingerprints[:-1]]))
    return fingerprints[first], np.add.reduceat(counts, first)


def partition_filters(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def filters(held):
        found, counts = add_counts(np.concatenate(held), np.ones(sum(map(len, held)), np.int64))
        sections = (found >> np.uint64(64 - SECTION_BITS)).astype(int)
        cuts = np.flatnonzero(np.diff(sections)) + 1
        parts = zip(np.split(found, cuts), np.split(counts, cuts), np.split(sections, cuts), strict=True)
        return pd.DataFrame([{"section": s[0], **build_filter(f, c)} for f, c, s in parts])

    held, size = [], 0
    for frame in frames:
        if len(frame):
            held.append(frame["fingerprint"].to_numpy().view(np.uint64))
            size += len(frame)
        if size >= FILTER_ROWS:
            yield filters(held)
            held, size = [], 0
    if held:
        yield filters(held)


def repeated_in_section(frame: pd.DataFrame) -> pd.DataFrame:
    parts = [read_filter(row) for row in frame.itertuples()]
    found, counts = add_counts(*(np.concatenate(x) for x in zip(*parts, strict=True)))
    return pd.DataFrame({"fingerprint": found[counts > 1].view(np.int64)})


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document with the document that stays for its text.

    Columns: ``doc_id``, ``keep_id`` (the largest id among equal texts),
    ``group_size``, ``kept`` and ``text_sha256``.  Texts are equal when their
    bytes are; a null text is an empty one.  A row without an id stays only in
    a group where no row has one.  Rows repeated with the same id can't be told
    apart and share their fate.  No rows give no rows.
    """
    rows = texts(docs).withColumn("fingerprint", F.xxhash64("text"))
    filters = rows.select("fingerprint").mapInPandas(partition_filters, FILTER)
    repeated = kept(filters.groupBy("section").applyInPandas(repeated_in_section, "fingerprint long"))
    same = (
        rows.join(repeated, "fingerprint", "left_semi")
        .groupBy("text")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
        .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    size = F.coalesce("group_size", F.lit(1).cast("long"))
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return (
        rows.select("doc_id", F.sha2("text", 256).alias("text_sha256"))
        .join(same, "text_sha256", "left")
        .select("doc_id", keep.alias("keep_id"), size.alias("group_size"), keep.eqNullSafe(F.col("doc_id")).alias("kept"), "text_sha256")
    )


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
