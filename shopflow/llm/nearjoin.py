"""Joins documents whose sets of five-word shingles overlap, by chosen paths.

A set is stood for by 128 of its shingles, each the least under a hash function
of its own.  In every run, sets that agree in one sampled shingle share a
bucket.  Buckets with many sets are split again, on further sampled shingles,
until they are small enough to compare all that they hold.  One run finds a
pair that is similar enough with a known chance, so the number of runs follows
from the recall that is asked for.

Sketches only gather candidates.  Whole sets of shingles decide which of them
are similar, and how many links each text has.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.common import kept, read_table, texts
from shopflow.llm.components import components
from shopflow.llm.words import Shingler, in_parts

SIMILARITY = 0.8
RECALL = 0.9999
SKETCH = 128
BUCKET = 256
#: A set follows so many sampled shingles out of a bucket that is split.
BRANCHES = 2
SPLITS = 3
RUNS = math.ceil(math.log(1 - RECALL) / math.log(1 - SIMILARITY * (1 - (1 - SIMILARITY) ** BRANCHES) ** SPLITS))
#: By sketch: sets this close to a bucket's pivot are left to it, as whatever is
#: similar to them is at least LINKED to the pivot too.
CLOSE, LINKED = 0.7, 0.35
#: Sets compared with each other at once, and their shingles.
BLOCK_SETS, BLOCK_SHINGLES = 400, 3_000_000
CELLS = 4_000_000
#: The width of the rings around a component's center, and how many of them make the distance of linked sets.
RING = 0.02
NEAR_RINGS = round((1 - SIMILARITY) / RING)
#: Blocks of a ring are numbered below this.
SALTS = 1 << 40

_FACTORS = np.random.default_rng(11).integers(0, 1 << 32, SKETCH, np.uint64).astype(np.uint32) | np.uint32(1)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The least hash value of a text's shingles under each hash function."""
    least = np.full(SKETCH, ~np.uint32(0))
    for i in range(0, len(shingles), 512):
        np.minimum(least, (shingles[i : i + 512, None] * _FACTORS).min(axis=0), out=least)
    return least


def _sketch_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shingler = Shingler()
    run = np.arange(RUNS, dtype=np.uint64) + np.uint64(1)
    for batch in batches:
        for i, j, part in in_parts(batch.column(1).to_pylist()):
            found = shingler.shingles(part)
            filled = [k for k, own in enumerate(found) if len(own)]
            if not filled:
                continue
            least = np.stack([sketch(found[k]) for k in filled])
            buckets = (least[:, :RUNS].astype(np.uint64) << np.uint64(8) | run) * np.uint64(0x9E3779B97F4A7C15)
            lists = pa.ListArray.from_arrays(np.arange(0, buckets.size + 1, RUNS, dtype=np.int32), buckets.view(np.int64).ravel())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(i, j - i).take(pa.array(filled)), pa.array([x.tobytes() for x in least.astype(np.uint8)], pa.binary()), lists],
                names=["text_key", "sketch", "buckets"])


def _agreement(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a == b).sum(axis=1) / SKETCH


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, SKETCH)


def link_bucket_members(bucket: np.ndarray, key: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of keys that hold together what may be similar within each bucket, one for each row at most.

    Takes one pivot after the other from every bucket, all buckets at a time.
    """
    alive, found = np.arange(len(bucket)), []
    while len(alive):
        own = bucket[alive]
        first = np.concatenate([[True], own[1:] != own[:-1]])
        pivot = alive[first][np.cumsum(first) - 1]
        alive, pivot = alive[~first], pivot[~first]
        same = _agreement(marks[alive], marks[pivot])
        linked = same >= LINKED
        found.append((alive[linked], pivot[linked]))
        alive = alive[same < CLOSE]
    if not found:
        return key[:0], key[:0]
    first = least_linked(len(key), *(np.concatenate(x) for x in zip(*found, strict=True)))
    apart = key != key[first]
    return key[apart], key[first[apart]]


def least_linked(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` rows the first one that links between rows ``a`` and ``b`` lead to."""
    first = np.arange(count)
    while True:
        least = first.copy()
        np.minimum.at(least, a, first[b])
        np.minimum.at(least, b, first[a])
        least = least[least]
        if (least == first).all():
            return first
        first = least


def _link_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links the rows of each bucket; they come sorted by bucket, which may go on in the next batch."""
    held = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, SKETCH), np.uint8)
    for batch in chain(batches, [None]):
        cut = len(held[0])
        if batch is not None:
            new = batch.column(0).to_numpy(), batch.column(1).to_numpy(), _matrix(batch.column(2))
            held = tuple(np.concatenate(x) for x in zip(held, new, strict=True))
            cut = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
        a, b = link_bucket_members(*(x[:cut] for x in held))
        held = tuple(x[cut:] for x in held)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def _compare_to_pivot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        same = _agreement(_matrix(batch.column("sketch")), _matrix(batch.column("pivot_sketch")))
        columns = [*(batch.column(c) for c in ("bucket", "text_key", "sketch", "n", "pivot")), pa.array(same)]
        yield pa.RecordBatch.from_arrays(columns, names=["bucket", "text_key", "sketch", "n", "pivot", "same"])


def _candidates(marks: DataFrame) -> DataFrame:
    """Links between texts that may be similar, enough to hold each such group together."""
    sketches = marks.select(F.col("text_key").alias("pivot"), F.col("sketch").alias("pivot_sketch"))
    members = marks.select(F.explode("buckets").alias("bucket"), "text_key", "sketch")
    small, links = [], []
    for level in range(SPLITS + 1):
        sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("text_key").alias("pivot"))
        large = kept(sizes.where(F.col("n") > BUCKET).join(sketches, "pivot"))
        if large.isEmpty():
            small.append(members)
            break
        small.append(members.join(large, "bucket", "left_anti"))
        compared = kept(members.join(large, "bucket").where("text_key != pivot").select("bucket", "text_key", "sketch", "n", "pivot", "pivot_sketch").mapInArrow(
            _compare_to_pivot, "bucket long, text_key long, sketch binary, n long, pivot long, same double"))
        links.append(compared.where(F.col("same") >= LINKED).select("text_key", "pivot"))
        rest = compared.where(F.col("same") < CLOSE)
        if level < SPLITS:
            paths = [F.xxhash64("bucket", F.lit(branch), F.substring("sketch", F.pmod(F.xxhash64("bucket", F.lit(branch)), F.lit(SKETCH)).cast("int") + 1, F.lit(1)))
                     for branch in range(BRANCHES)]
            members = kept(rest.select(F.explode(F.array(*paths)).alias("bucket"), "text_key", "sketch"))
        else:
            # Where further splits don't help, all are compared with all, block by block.
            blocks = F.ceil(F.col("n") / BUCKET)
            dealt = rest.withColumn("block", F.pmod(F.xxhash64("text_key"), blocks))
            dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
            small.append(dealt.select(F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")).alias("bucket"), "text_key", "sketch"))
    ordered = reduce(DataFrame.union, [s.select("bucket", "text_key", "sketch") for s in small]).repartition("bucket").sortWithinPartitions("bucket", "text_key")
    return reduce(DataFrame.union, links, ordered.mapInArrow(_link_buckets, "a long, b long"))


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    owner, values = owner[order], values[order]
    first = np.concatenate([[True], values[1:] != values[:-1]])
    column = np.cumsum(first) - 1
    several = np.bincount(column)[column] > 1
    owner, column = owner[several], column[several]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    width = max(1, CELLS // len(sets))
    at = 0
    while at < len(column):
        end = int(np.searchsorted(column, column[at] + width))
        has = np.zeros((len(sets), column[end - 1] - column[at] + 1), np.float32)
        has[owner[at:end], column[at:end] - column[at]] = 1
        shared += has @ has.T
        at = end
    return shared


def similar(sets: list[np.ndarray], similarity: float = SIMILARITY) -> np.ndarray:
    """Which two of the sets have a Jaccard similarity of at least ``similarity``, none with itself."""
    size = np.array([len(s) for s in sets], np.float64)
    shared = overlaps(sets).astype(np.float64)
    found = shared >= similarity * (size[:, None] + size - shared) - 1e-9
    np.fill_diagonal(found, False)
    return found


def _compare_sets(table: pa.Table) -> pa.Table:
    key, block = table.column("text_key").to_numpy(), table.column("block").to_numpy()
    found = similar([np.frombuffer(s, np.uint32) for s in table.column("shingles").to_pylist()])
    if table.column("left")[0] != table.column("right")[0]:
        found &= block[:, None] != block
    first = least_linked(len(key), *np.nonzero(found))
    return pa.table({"text_key": key, "first": key[first], "links": found.sum(axis=1)})


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shingler = Shingler()
    for batch in batches:
        for i, j, part in in_parts(batch.column("text").to_pylist()):
            sets = [np.unique(s) for s in shingler.shingles(part)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).slice(i, j - i) for c in ("component", "text_key")), pa.array([len(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                names=["component", "text_key", "n", "shingles"])


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many sets of a component hold each shingle."""
    for batch in batches:
        component = batch.column("component").to_numpy()
        sets = [np.frombuffer(s, np.uint32) for s in batch.column("shingles").to_pylist()]
        for one in np.unique(component):
            shingle, n = np.unique(np.concatenate([sets[k] for k in np.flatnonzero(component == one)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), one)), pa.array(shingle.astype(np.int64)), pa.array(n)], names=["component", "shingle", "n"])


def ring(shingles: np.ndarray, center: np.ndarray) -> int:
    """The ring around ``center`` that a set lies in, by Jaccard distance; both are sorted."""
    shared = np.isin(shingles, center, assume_unique=True).sum()
    return int((1 - shared / (len(shingles) + len(center) - shared)) / RING + 1e-9)


def _find_rings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        centers = batch.column("center")
        rings = [ring(np.frombuffer(s, np.uint32), centers[k].values.to_numpy()) if centers[k].is_valid else NEAR_RINGS
                 for k, s in enumerate(batch.column("shingles").to_pylist())]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("component", "text_key", "n", "shingles")), pa.array(rings, pa.int64())],
                                         names=["component", "text_key", "n", "shingles", "ring"])


def _in_rings(sets: DataFrame) -> DataFrame:
    """The sets with their ``ring`` around what most sets of their component hold.

    Components that are compared at once need none: all their sets share a ring
    that settles nothing.
    """
    large = sets.groupBy("component").agg(F.count(F.lit(1)).alias("members"), F.sum("n").alias("total"))
    large = kept(large.where((F.col("members") > BLOCK_SETS) | (F.col("total") > BLOCK_SHINGLES)).select("component", "members"))
    if large.isEmpty():
        return sets.withColumn("ring", F.lit(NEAR_RINGS).cast("long"))
    counts = sets.join(large, "component", "left_semi").mapInArrow(_count_shingles, "component long, shingle long, n long")
    held = counts.groupBy("component", "shingle").agg(F.sum("n").alias("n")).join(large, "component").where("2 * n > members")
    # Fewer than two times the shingles of an average set.
    centers = held.groupBy("component").agg(F.sort_array(F.collect_list("shingle")).alias("center"))
    return kept(sets.join(centers, "component", "left").mapInArrow(_find_rings, "component long, text_key long, n long, shingles binary, ring long"))


def _links_of_sets(sets: DataFrame) -> DataFrame:
    """``text_key``, ``first`` and ``links``: links counted in parts, and a text that each part leads to.

    By the triangle inequality, the rings of two sets often settle whether they
    are similar.  Only the sets of other pairs of rings are compared, in blocks.
    """
    sets = _in_rings(sets)
    salts = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_SETS, F.sum("n") / BLOCK_SHINGLES))
    rings = sets.groupBy("component", "ring").agg(F.count(F.lit(1)).alias("members"), F.min("text_key").alias("first"), salts.alias("salts"))
    rings = rings.groupBy("component").agg(F.collect_list(F.struct("ring", "members", "first", "salts")).alias("rings"))  # 1 / RING at most
    placed = sets.join(rings, "component")

    def surely_linked(other: Column) -> Column:
        return F.col("ring") + other["ring"] + 2 <= NEAR_RINGS

    def unsettled(other: Column) -> Column:
        return ~surely_linked(other) & (F.abs(F.col("ring") - other["ring"]) <= NEAR_RINGS)

    others = F.aggregate(F.filter("rings", surely_linked), F.lit(0).cast("long"), lambda n, r: n + r["members"])
    itself = F.when(2 * F.col("ring") + 2 <= NEAR_RINGS, 1).otherwise(0)
    settled = placed.select("text_key", F.array_min("rings")["first"].alias("first"), (others - itself).alias("links"))

    own = F.filter("rings", lambda r: r["ring"] == F.col("ring"))[0]["salts"]
    blocks = F.flatten(F.transform(F.filter("rings", unsettled), lambda r: F.transform(
        F.sequence(F.lit(0).cast("long"), r["salts"] - 1), lambda salt: r["ring"] * SALTS + salt)))
    dealt = placed.withColumn("block", F.col("ring") * SALTS + F.pmod(F.xxhash64("text_key"), own)).withColumn("other", F.explode(blocks))
    compared = dealt.select(
        "component", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"), "text_key", "block", "shingles"
    ).groupBy("component", "left", "right").applyInArrow(_compare_sets, "text_key long, first long, links long")
    return kept(compared.union(settled).where("links > 0"))


def similar_texts(rows: DataFrame) -> DataFrame:
    """``text_key``, ``class`` and ``links`` of the texts that have a similar one.

    ``rows`` has ``text`` and its ``text_key``.  Texts are in one class when a
    chain of links joins them; ``links`` counts the other texts that are
    similar to this one.
    """
    marks = rows.select("text_key", "text").mapInArrow(_sketch_texts, "text_key long, sketch binary, buckets array<long>")
    marks = kept(marks.dropDuplicates(["text_key"]))
    groups = components(_candidates(marks))
    groups = kept(groups.select("component", F.col("node").alias("text_key")).union(groups.select("component", "component").distinct()))
    sets = rows.select("text_key", "text").dropDuplicates(["text_key"]).join(groups, "text_key")
    found = _links_of_sets(kept(sets.mapInArrow(_shingle_sets, "component long, text_key long, n long, shingles binary")))
    classes = components(found.select("text_key", "first"))
    return found.groupBy("text_key").agg(F.sum("links").alias("links")).join(
        classes.withColumnRenamed("node", "text_key"), "text_key", "left"
    ).select("text_key", F.coalesce("component", "text_key").alias("class"), "links")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id``, ``links``, ``copies`` and ``kept``.

    Two texts are linked when their sets of five-word shingles have a Jaccard
    similarity of at least 0.8; a text of fewer words is one shingle.  Case and
    marks don't count.  ``class_id`` is the smallest document id that a chain
    of links or equal texts leads to.  ``links`` counts the other texts linked
    to this one and ``copies`` the other documents with the very same text.
    ``kept`` marks the document that stands for its class; rows that repeat it
    share the mark.  Texts without words, null ones included, are linked to
    their copies alone.  Documents without an id come last when one is chosen.
    """
    rows = texts(docs).withColumn("text_key", F.xxhash64("text"))
    slim = rows.select("doc_id", "text_key")
    each = slim.groupBy("text_key").agg(F.min("doc_id").alias("first_id"), (F.count(F.lit(1)) - 1).alias("copies"))
    each = each.join(similar_texts(rows), "text_key", "left").select(
        "text_key", "first_id", "copies", F.coalesce("class", "text_key").alias("class"), F.coalesce("links", F.lit(0)).alias("links"))
    each = kept(each)
    first = F.min(F.struct(F.col("first_id").isNull().alias("none"), "first_id", "text_key"))
    chosen = each.groupBy("class").agg(first.alias("chosen"))
    each = each.join(chosen, "class").select("text_key", F.col("chosen.first_id").alias("class_id"), F.col("chosen.text_key").alias("chosen"), "links", "copies")
    stays = (F.col("text_key") == F.col("chosen")) & F.col("doc_id").eqNullSafe(F.col("class_id"))
    return slim.join(each, "text_key").select("doc_id", "class_id", "links", "copies", stays.alias("kept"), "text_key")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of similar ones, with all its columns.

    That is the one with the smallest id.  See ``near_duplicates`` for what is
    similar.  Of rows that repeat an id and a text, one stays.
    """
    chosen = near_duplicates(docs).where("kept").select("text_key", F.struct("doc_id").alias("id")).distinct()
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(text).alias("text_key"), F.struct("doc_id").alias("id"))
    return rows.join(chosen, ["text_key", "id"], "left_semi").dropDuplicates(["text_key", "id"]).select("row.*")


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of similar texts among all documents."""
    return near_duplicates(read_table(spark, tables_dir, "documents")).drop("text_key")
