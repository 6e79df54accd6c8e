"""A manifest of a dataset as a tree of hashes, with a proof for every document.

The documents of a source are leaves in the order of their ids.  Runs of sixteen
nodes are hashed to the node above them until one is left for each source, and
the sources' nodes are hashed in the same way to the root.  A document's proof
holds the other nodes of each run on its way to the root.

Blocks of consecutive leaves build their subtrees by themselves.  Then they
exchange roots as in a butterfly network.  In each round, blocks at the same
place in neighbouring subtrees form groups; every block sends its subtree's root
and receives the others, from which each member works out the node above on its
own.  So a block holds its proof once it knows the root, and nothing has to be
handed down again.
"""

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.llm.common import kept, read_table

FANOUT = 16
#: Levels of a subtree that a block builds by itself; it has FANOUT times as many leaves with each.
BLOCK_LEVELS = 3
#: Trees of more levels than this would have more leaves than a number of 64 bits can count.
MOST_LEVELS = 15
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<left: string, right: string>>"


def leaf(*values: Column) -> Column:
    """The hash of a row's values, each with its length, so that no two rows read alike."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, values)), 256)


def _levels(leaves: Column) -> Column:
    """How often a tree's nodes are hashed together until one is left."""
    return reduce(Column.__add__, [(leaves > F.lit(FANOUT**k)).cast("int") for k in range(MOST_LEVELS)])


def _in_order(leaves: DataFrame) -> DataFrame:
    """Leaves with their ``place`` in their source, counted from 0, and ``leaves``, how many the source has.

    Rows are sorted in ranges of source and id, so a source of any size is
    spread over many tasks.
    """
    order = ["source", "doc_id", "leaf"]
    ranges = kept(leaves.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    counts = ranges.groupBy("source", "part").agg(F.count(F.lit(1)).alias("n"))
    parts = Window.partitionBy("source").orderBy("part")
    before = F.sum("n").over(parts.rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select(F.struct("source", "part").alias("range"), F.coalesce(before, F.lit(0)).alias("start"),
                           F.sum("n").over(Window.partitionBy("source")).alias("leaves"))
    within = F.row_number().over(Window.partitionBy("source", "part").orderBy("doc_id", "leaf")) - 1
    ranges = ranges.withColumn("within", within).withColumn("range", F.struct("source", "part"))
    return ranges.join(starts, "range").withColumn("place", F.col("start") + F.col("within")).drop("range", "part", "within", "start")


def _exchange(nodes: DataFrame, first: int = 0) -> DataFrame:
    """``tree``, ``place``, ``root`` and ``path`` of nodes that all learn their tree's root.

    ``nodes`` has ``tree``, ``place`` without gaps, ``root`` and ``leaves``, the
    number of leaves of the tree.  The nodes are ``first`` levels above them.
    """
    blocks = F.ceil(F.col("leaves") / FANOUT**first)
    nodes = kept(nodes.select("tree", "place", "root", _levels(F.col("leaves")).alias("levels"), blocks.alias("blocks"), F.array().cast(PATH).alias("path")))
    rounds = (nodes.agg(F.max("levels")).first()[0] or 0) - first
    finished = [nodes.where(F.col("levels") <= first)]
    for r in range(rounds):
        width = FANOUT**r  # places that a subtree of this round covers
        low, subtree = F.pmod("place", F.lit(width)), F.floor(F.col("place") / width)
        # The last subtree may have fewer places; its blocks stand in for those that it lacks.
        size = F.least(F.lit(width), F.col("blocks") - subtree * width)
        last_place = F.when(subtree % FANOUT == 0, low).otherwise(F.lit(width - 1))
        sent = nodes.where(F.col("levels") > first + r).select(
            "*", subtree.alias("subtree"), low.alias("low"), F.explode(F.sequence(low, last_place, size)).alias("to"))
        member = F.struct("subtree", "root", (F.col("to") == F.col("low")).alias("stays"), "place", "path", "levels", "blocks")
        groups = sent.groupBy("tree", F.floor(F.col("subtree") / FANOUT).alias("above"), "to").agg(
            F.sort_array(F.collect_list(member)).alias("members"))  # FANOUT members at most
        roots = F.transform("members", lambda m: m["root"])
        groups = groups.select("tree", roots.alias("roots"), F.sha2(F.array_join(roots, ""), 256).alias("root"), F.posexplode("members").alias("nth", "m"))
        step = F.struct(F.array_join(F.slice("roots", 1, F.col("nth")), "").alias("left"),
                        F.array_join(F.slice("roots", F.col("nth") + 2, FANOUT), "").alias("right"))
        nodes = kept(groups.where("m.stays").select(
            "tree", "m.place", "root", "m.levels", "m.blocks", F.concat("m.path", F.array(step)).alias("path")))
        finished.append(nodes.where(F.col("levels") == first + r + 1))
    return reduce(DataFrame.unionByName, finished).select("tree", "place", "root", "path")


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def block_levels(leaves: list[str], levels: int) -> list[list[str]]:
    """The nodes of a block's subtree, from its leaves to its root."""
    found = [leaves]
    for _ in range(levels):
        below = found[-1]
        found.append([_hash("".join(below[i : i + FANOUT])) for i in range(0, len(below), FANOUT)])
    return found


def path_of(nodes: list[list[str]], place: int) -> Iterator[tuple[str, str]]:
    """The nodes to the left and right of a leaf's ancestor in its run, level by level."""
    for level in nodes[:-1]:
        run = place // FANOUT * FANOUT
        yield "".join(level[run:place]), "".join(level[place + 1 : run + FANOUT])
        place //= FANOUT


def folded(node: str, path: list[tuple[str, str]]) -> str:
    """The root that a leaf leads to along a path."""
    for left, right in path:
        node = _hash(left + node + right)
    return node


def merkle_manifest(docs: DataFrame, claim: Column | None = None, block_levels_alone: int = BLOCK_LEVELS) -> DataFrame:
    """One row per document: ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root``, ``proof_sha256``, ``folded_root`` and ``verified``.

    ``leaf`` hashes the document's id, source, language, length and text, nulls
    included; ``subroot`` is its source's node and ``root`` that of the whole
    dataset.  ``proof_sha256`` hashes the other nodes that its proof consists
    of.  ``claim`` is the leaf that a holder of the document presents, such as
    ``leaf`` over a copy's columns; ``folded_root`` is where the proof leads
    from there, and ``verified`` tells whether that is the root.  Where there is
    no claim, the document's own leaf is verified.

    A null source is one of its own, ahead of all others; documents without an
    id come first in theirs, and rows with the same id are ordered by leaf, so
    the root doesn't depend on how rows are stored.  Empty texts and null ones
    have different leaves.  No rows give no rows; further columns are ignored.
    """
    own = leaf(*map(F.col, FIELDS))
    claimed = own if claim is None else F.coalesce(claim, own)
    width = FANOUT**block_levels_alone
    rows = _in_order(docs.select("doc_id", F.col("source").cast("string").alias("source"), own.alias("leaf"), claimed.alias("claim")))
    block = F.struct("source", F.floor(F.col("place") / width).alias("block"))
    rows = kept(rows.select("*", block.alias("block")))

    def levels_alone(leaves: pa.Table) -> list[list[str]]:
        levels = sum(leaves.column("leaves")[0].as_py() > FANOUT**k for k in range(block_levels_alone))
        return block_levels(leaves.sort_by("place").column("leaf").to_pylist(), levels)

    def root_of_block(key: tuple, leaves: pa.Table) -> pa.Table:
        source, place = key[0].as_py().values()
        return pa.table({"source": pa.array([source], pa.string()), "place": pa.array([place], pa.int64()), "root": [levels_alone(leaves)[-1][0]],
                         "leaves": leaves.column("leaves").slice(0, 1)})

    blocks = rows.select("block", "place", "leaf", "leaves").groupBy("block").applyInArrow(root_of_block, "source string, place long, root string, leaves long")
    blocks = kept(_exchange(blocks.withColumn("tree", F.struct("source")), block_levels_alone))

    # The sources' roots are leaves of the tree above them.
    sources = blocks.where("place = 0").select(F.lit(None).cast("string").alias("source"), F.col("tree.source").alias("doc_id"), F.col("root").alias("leaf"))
    sources = kept(_in_order(sources))
    top = _exchange(sources.select(F.struct("source").alias("tree"), "place", F.col("leaf").alias("root"), "leaves"))
    top = sources.select("place", F.struct(F.col("doc_id").alias("source")).alias("tree"), F.col("leaf").alias("subroot")).join(
        top.select("place", "root", F.col("path").alias("rest")), "place").drop("place")
    ways = blocks.select("tree", "place", "path").join(top, "tree").select(
        F.struct("tree.source", F.col("place").alias("block")).alias("block"), "subroot", "root", F.concat("path", "rest").alias("path"))

    def prove(leaves: pa.Table, way: pa.Table) -> pa.Table:
        leaves, nodes = leaves.sort_by("place"), levels_alone(leaves)
        above = [(step["left"], step["right"]) for step in way.column("path")[0].as_py()]
        proofs, roots = [], []
        for at, node in enumerate(leaves.column("claim").to_pylist()):
            path = [*path_of(nodes, at), *above]
            proofs.append(_hash("".join(left + right for left, right in path)))
            roots.append(folded(node, path))
        same = {c: pa.array(way.column(c).to_pylist() * len(leaves)) for c in ("subroot", "root")}
        return pa.table({c: leaves.column(c) for c in ("doc_id", "source", "leaf")} | same | {"proof_sha256": proofs, "folded_root": roots})

    proven = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, source string, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    found = rows.select("block", "doc_id", "source", "place", "leaf", "claim", "leaves").groupBy("block").cogroup(ways.groupBy("block")).applyInArrow(prove, proven)
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def proven_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proves all documents against their manifest; a fifth of them is presented with a text in lower case, which must fail."""
    docs = read_table(spark, tables_dir, "documents")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    copy = {"text": F.translate("text", capitals, capitals.lower())}
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return merkle_manifest(docs, F.when(altered, leaf(*(copy.get(c, F.col(c)) for c in FIELDS)))).drop("source")
