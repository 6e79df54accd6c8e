"""Documents as compressed token ids in files, written in document order and read back.

The store is a Parquet folder.  A row is a segment: whole documents one after
the other, with their ids and lengths, and the coded blocks of their token ids
with a checksum for each block.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.llm import rangecoder
from shopflow.llm.common import read_table, shared_folder, texts
from shopflow.llm.packing import with_end
from shopflow.llm.tokens import chunks, default_vocabulary, word_tokenizer

END_ID = 1
#: About this many characters of text go to one segment; a longer document is not cut.  A last
#: segment of less than half of that joins the one before it, as few blocks take nearly as long to code as many.
SEGMENT_CHARS = 10_000_000

SEGMENT = "part int, segment int, doc_ids array<{id}>, lengths array<int>, n_tokens long, sizes array<int>, blocks binary, checks array<long>"


def checksums(ids: np.ndarray) -> list[int]:
    """A checksum for the ids of each block."""
    data, size = ids.astype("<u4").tobytes(), 4 * rangecoder.BLOCK
    return [zlib.crc32(data[at : at + size]) for at in range(0, len(data), size)]


def write_tokens(docs: DataFrame, path: str, vocabulary: str) -> None:
    """Tokenizes all documents and writes them to ``path`` in ascending order of ``doc_id``.

    Each document ends with the id 1.  A null text is an empty one; rows
    without a document id come first; rows that share one are ordered by text.
    No documents make a store without segments; further columns are ignored.
    """
    rows = texts(docs)
    schema = SEGMENT.format(id=rows.schema["doc_id"].dataType.simpleString())

    def segment(number: int, held: list) -> pa.RecordBatch:
        ids = np.concatenate([ids for _, ids, _ in held])
        blocks, sizes = rangecoder.encode(ids)
        names = pa.concat_arrays([names for names, _, _ in held])
        row = {"part": TaskContext.get().partitionId(), "segment": number, "doc_ids": names.to_pylist(),
               "lengths": np.concatenate([n for _, _, n in held]), "n_tokens": len(ids), "sizes": sizes,
               "blocks": blocks, "checks": checksums(ids)}
        types = {"part": pa.int32(), "segment": pa.int32(), "doc_ids": pa.list_(names.type), "lengths": pa.list_(pa.int32()),
                 "n_tokens": pa.int64(), "sizes": pa.list_(pa.int32()), "blocks": pa.binary(), "checks": pa.list_(pa.int64())}
        return pa.RecordBatch.from_arrays([pa.array([row[k]], t) for k, t in types.items()], names=list(types))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, full, held, chars, number = word_tokenizer(vocabulary), [], [], 0, 0
        for batch in batches:
            found = batch.column(1).to_pylist()
            for i, j in chunks(found):
                held.append((batch.column(0).slice(i, j - i), *with_end(*tokenizer.encode(found[i:j]), END_ID)))
                chars += sum(map(len, found[i:j]))
                if chars >= SEGMENT_CHARS:
                    if full:
                        yield segment(number, full)
                        number += 1
                    full, held, chars = held, [], 0
        if chars < SEGMENT_CHARS // 2:
            full, held = full + held, []
        for last in filter(None, (full, held)):
            yield segment(number, last)
            number += 1

    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(code, schema).write.option("compression", "none").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before it.  A block whose ids
    don't match their checksum ends the read with an error that names it.
    """
    segments = spark.read.parquet(path)
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("part_tokens").over(before), F.lit(0)).alias("part_start"))
    counts = segments.select("part", "segment", "n_tokens").join(parts, "part")
    earlier = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("part", "segment", (F.col("part_start") + F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0))).alias("start"))
    element = segments.schema["doc_ids"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                names = batch.column("doc_ids")[k].values
                lengths, sizes = (batch.column(c)[k].values.to_numpy() for c in ("lengths", "sizes"))
                ids = rangecoder.decode(batch.column("blocks")[k].as_py(), sizes, int(lengths.sum()))
                wrong = [n for n, (a, b) in enumerate(zip(checksums(ids), batch.column("checks")[k].as_py(), strict=True)) if a != b]
                if wrong:
                    raise ValueError(f"blocks {wrong} of segment {batch.column('segment')[k]} in part {batch.column('part')[k]} are damaged")
                ends = np.cumsum(lengths, dtype=np.int64)
                for a in range(0, len(names), 4096):
                    cut = [ids[e - n : e].tobytes() for e, n in zip(ends[a : a + 4096], lengths[a : a + 4096], strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(cut), batch.column("part")[k].as_py(), np.int32)),
                         pa.array(np.full(len(cut), batch.column("segment")[k].as_py(), np.int32)), names.slice(a, len(cut)),
                         pa.array((ends - lengths)[a : a + 4096]), pa.array(lengths[a : a + 4096].astype(np.int64)), pa.array(cut, pa.binary())],
                        names=["part", "segment", "doc_id", "in_segment", "n_tokens", "ids"])

    found = segments.select("part", "segment", "doc_ids", "lengths", "sizes", "blocks", "checks").mapInArrow(
        decode, f"part int, segment int, doc_id {element}, in_segment long, n_tokens long, ids binary")
    # The starts are a row for each segment, thousands of documents, so they may be sent to all tasks.
    return found.join(F.broadcast(starts), ["part", "segment"]).select(
        "doc_id", (F.col("start") + F.col("in_segment")).alias("start"), "n_tokens", "ids")


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents as compressed token ids and reports what the files hold."""
    path = shared_folder(spark)
    write_tokens(read_table(spark, tables_dir, "documents"), path, default_vocabulary())
    return read_tokens(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
