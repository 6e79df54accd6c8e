"""Packs tokenized documents into training sequences of equal attention cost.

Attention costs grow with the square of a document's length, so sequences that
hold the same number of tokens can differ widely in work.  Documents are taken
by descending cost; each goes to the sequence of the lowest cost so far that
has room for it.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.common import read_table, texts
from shopflow.llm.tokens import chunks, default_vocabulary, word_tokenizer

END_ID = 2
SEQUENCE_TOKENS = 4096
#: Texts packed together: enough for about a thousand sequences.
GROUP_CHARS = 8_000_000
#: Cost of a token by itself, in units of the cost of one attended pair of tokens.
TOKEN_COST = 2048

PIECES = "doc_id {id}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def attention_cost(length):
    return TOKEN_COST * length + length * length


def assign(lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Pieces (document, start, length, sequence, offset) that cover all documents.

    Whole sequences are cut from documents longer than one.  What remains is
    assigned by descending cost.  Documents that fit nowhere whole are cut to
    fill the room left over.  The last tokens, fewer than a sequence, go to
    sequences whose lengths are powers of two, which need no padding.
    """
    whole = lengths // capacity
    doc = np.repeat(np.arange(len(lengths)), whole)
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(whole) - whole, whole)
    full = np.stack([doc, nth * capacity, np.full(len(doc), capacity), np.arange(len(doc)), np.zeros(len(doc), int)], 1)

    rest = lengths - whole * capacity
    opened = int(rest.sum()) // capacity
    room, cost = np.full(opened, capacity), np.zeros(opened)
    pieces, uncut = [], []
    for d in np.argsort(-rest, kind="stable")[: np.count_nonzero(rest)]:
        n = int(rest[d])
        fits = np.where(room >= n, cost, np.inf)
        s = int(fits.argmin()) if opened else 0
        if not opened or fits[s] == np.inf:
            uncut.append((d, int(whole[d]) * capacity, n))
            continue
        pieces.append((d, whole[d] * capacity, n, s, capacity - room[s]))
        room[s] -= n
        cost[s] += attention_cost(n)

    tail = int(rest.sum()) - opened * capacity
    sizes = [1 << b for b in range(capacity.bit_length() - 1, -1, -1) if tail >> b & 1]
    gaps = [(int(s), int(room[s]), capacity - int(room[s])) for s in np.argsort(cost, kind="stable") if room[s]]
    gaps = iter(gaps + [(opened + k, n, 0) for k, n in enumerate(sizes)])
    free = 0
    for d, start, n in uncut:
        while n:
            if not free:
                s, free, offset = next(gaps)
            cut = min(n, free)
            pieces.append((d, start, cut, s, offset))
            start, n, free, offset = start + cut, n - cut, free - cut, offset + cut
    rows = np.array(pieces, np.int64).reshape(-1, 5)
    rows[:, 3] += len(doc)
    return np.concatenate([full.astype(np.int64), rows])


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of a document, with the sequence that holds it and its ids.

    Columns: ``doc_id``, ``start`` (ids of the document before the piece),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and
    ``ids``, little-endian unsigned 32-bit integers.  Each task packs the
    documents that it reads, so no text or id is shuffled.  A null or empty
    text is a document of the end id alone; repeated rows and rows without an
    id are packed like others; no rows give no pieces; further columns are
    ignored.
    """
    rows = texts(docs)
    schema = PIECES.format(id=rows.schema["doc_id"].dataType.simpleString())

    def groups(batches):
        tokenizer, held, size = word_tokenizer(vocabulary), [], 0
        for batch in batches:
            found = batch.column(1).to_pylist()
            for i, j in chunks(found):
                part = found[i:j]
                held.append((batch.column(0).slice(i, j - i), *with_end(*tokenizer.encode(part), END_ID)))
                size += sum(map(len, part))
                if size >= GROUP_CHARS:
                    yield held
                    held, size = [], 0
        if held:
            yield held

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = TaskContext.get().partitionId() << 40
        for held in groups(batches):
            names = pa.concat_arrays([names for names, _, _ in held])
            ids = np.concatenate([ids for _, ids, _ in held])
            lengths = np.concatenate([lengths for _, _, lengths in held])
            first = np.cumsum(lengths) - lengths
            found = assign(lengths, capacity)
            for at in range(0, len(found), 4096):
                d, start, length, sequence, offset = found[at : at + 4096].T
                cut = [ids[a : a + n].tobytes() for a, n in zip(first[d] + start, length, strict=True)]
                columns = [names.take(pa.array(d)), start, length, lengths[d], sequence + sequences, offset, cut]
                yield pa.RecordBatch.from_arrays([pa.array(c) if not isinstance(c, pa.Array) else c for c in columns],
                                                 names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
            sequences += int(found[:, 3].max(initial=-1)) + 1

    return rows.mapInArrow(pack, schema)


def with_end(ids: np.ndarray, lengths: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids with ``end_id`` after each document's, and the new lengths."""
    return np.insert(ids, np.cumsum(lengths), np.uint32(end_id)), lengths + 1


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packs all documents; a checksum stands for each piece's ids."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), default_vocabulary())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
