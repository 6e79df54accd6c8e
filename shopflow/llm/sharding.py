"""Cuts a corpus into shards of equal size that hold similar documents.

A k-d tree over the documents' metadata: each node is cut at the weighted
median of its widest dimension until there are as many leaves as shards.  Equal
texts always share a shard.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.llm.common import kept, read_table

SHARDS = 16
#: A coordinate is a value of so many bits, above bits that order equal values by their text.
VALUE_BITS, TIE_BITS = 10, 24
FINE_BITS = 12
#: Documents of a shard are numbered in so many parts, side by side.
PARTS = 64


def _coordinates(level: int) -> list[Column]:
    """The group's place in each dimension: language, source, and size on a log scale."""
    most = (1 << VALUE_BITS) - 1
    tie = F.shiftrightunsigned(F.xxhash64("text_key", F.lit(level)), 64 - TIE_BITS)
    values = [F.pmod(F.crc32(F.coalesce(c, F.lit(""))), F.lit(most)) for c in ("lang", "source")]
    values.append(F.least(F.log2("row_bytes") * 32, F.lit(most)))
    return [F.shiftleft(v.cast("long"), TIE_BITS) + tie for v in values]


def _cuts(groups: DataFrame, leaves: dict[int, int]) -> dict[int, tuple[int, int]]:
    """For each node that is to be cut: the dimension, and the last coordinate of its first half.

    What the nodes send back are their ranges and two histograms of at most
    2**12 bins, however many documents there are.
    """
    ranges = groups.groupBy("node").agg(
        F.sum("bytes").alias("bytes"), *(F.max(F.col("at")[i]).alias(f"max{i}") for i in range(3)), *(F.min(F.col("at")[i]).alias(f"min{i}") for i in range(3))
    ).collect()
    widest = {r.node: max(range(3), key=lambda i: r[f"max{i}"] - r[f"min{i}"]) for r in ranges}
    if not widest:
        return {}
    target = {r.node: float(r.bytes) * (leaves[r.node] // 2) / leaves[r.node] for r in ranges}
    chosen = F.element_at("at", _lookup({n: d + 1 for n, d in widest.items()}).cast("int"))
    at = groups.select("node", "bytes", chosen.alias("at"))

    def step(bits: int, start: dict[int, tuple[int, float]]) -> dict[int, tuple[int, float]]:
        """By node, the bin where the running sum passes the target, and the sum before it."""
        bins, found = {}, dict(start)
        for r in at.groupBy("node", F.shiftright("at", bits).alias("bin")).agg(F.sum("bytes").alias("bytes")).orderBy("node", "bin").collect():
            bins.setdefault(r.node, []).append((r.bin, r.bytes))
        for node, sums in bins.items():
            before = start[node][1]
            for place, size in sums:
                found[node] = place, before
                if before + size >= target[node]:
                    break
                before += size
        return found

    coarse = step(TIE_BITS, {n: (0, 0.0) for n in widest})
    at = at.where(F.shiftright("at", TIE_BITS) == _lookup({n: b for n, (b, _) in coarse.items()}))
    fine = step(TIE_BITS - FINE_BITS, coarse)
    return {n: (widest[n], (b + 1 << TIE_BITS - FINE_BITS) - 1) for n, (b, _) in fine.items()}


def _lookup(values: dict[int, int]) -> Column:
    pairs = [F.lit(x).cast("long") for pair in values.items() for x in pair]
    return F.element_at(F.create_map(*pairs), F.col("node"))


def kd_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """One row per document with its shard and its place there.

    Columns: ``doc_id``, ``size`` (bytes of the text plus one), ``text_crc32``,
    ``shard`` and ``slot``, counted from 0 without gaps.  Shards are near equal
    in bytes as far as groups of equal texts, which are never parted, allow.  A
    null text is an empty one, and a null language or source is a value of its
    own.  Repeated rows each get a slot; no rows give no rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_key"), F.col("lang").cast("string").alias("lang"), F.col("source").cast("string").alias("source"),
    )
    groups = kept(rows.groupBy("text_key").agg(
        F.sum("size").alias("bytes"), F.max("size").alias("row_bytes"), F.min("lang").alias("lang"), F.min("source").alias("source")))
    node, leaves, done, level = F.lit(1).cast("long"), {1: shards}, {}, 0
    placed = groups.withColumn("node", node)
    while leaves:
        done |= {n: len(done) + i for i, n in enumerate(sorted(n for n, k in leaves.items() if k == 1))}
        leaves = {n: k for n, k in leaves.items() if k > 1}
        open_nodes = placed.where(F.col("node").isin(list(leaves))) if leaves else None
        cuts = _cuts(open_nodes.withColumn("at", F.array(*_coordinates(level))), leaves) if leaves else {}
        leaves = {2 * n + h: (k // 2, k - k // 2)[h] for n, k in leaves.items() if n in cuts for h in (0, 1)}
        if cuts:
            at = F.element_at(F.array(*_coordinates(level)), _lookup({n: d + 1 for n, (d, _) in cuts.items()}).cast("int"))
            child = F.col("node") * 2 + (at > _lookup({n: c for n, (_, c) in cuts.items()})).cast("long")
            placed = kept(placed.withColumn("node", F.coalesce(child, F.col("node"))))
        level += 1
    shard = _lookup(done).cast("int") if done else F.lit(0)
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int")
    slim = rows.select("doc_id", "size", "text_crc32", "text_key", part.alias("part"))
    found = kept(slim.join(placed.select("text_key", shard.alias("shard")), "text_key").drop("text_key"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = found.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n")).select(
        "shard", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32")) - 1
    # The starts are one row for each shard and part, whatever the corpus holds.
    return found.withColumn("within", within).join(F.broadcast(starts), ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("within")).alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes."""
    found = kd_shards(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
