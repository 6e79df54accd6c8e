"""Finds documents that hold items of a benchmark, word for word or reworded.

Passages of sixteen words become TF-IDF vectors, which a randomised singular
value decomposition maps to a few latent dimensions.  Passages of documents
that come close to one of a benchmark item there are candidates.  The longest
common subsequence of words then tells how much of the item the document holds,
and where that leaves doubt, the item's answer has to be there too.  Very short
items are looked up word for word.
"""

import re
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.common import kept, read_table, texts
from shopflow.llm.tokens import chunks
from shopflow.llm.words import Shingler, word_hashes

#: Words are hashed to so many terms, and terms mapped to so many latent dimensions.
TERMS, DIMENSIONS = 1 << 13, 128
#: A passage is two steps long; passages begin at every step.
STEP = 8
#: Words that a candidate shares with the item's passage at least.
SHARED_WORDS = 5
#: Shares of an item's words that a document must hold in order: surely, and with the item's answer.
SURE, LIKELY = 0.8, 0.6
#: Items of fewer words say too little to tell a reworded copy from chance; they must be held word for word.
LEAST_WORDS = 8
#: The cosine of passages to compare: what a copy of the shortest items has, which fills half a passage, with the least share kept.
NEAR = LIKELY * (LEAST_WORDS / (2 * STEP)) ** 0.5
#: Benchmark items that are sent to all tasks at once.
ITEMS = 20_000
#: What is worked on at once: characters hashed, words of whole texts, and rows or products that stay in a core's cache.
PART_CHARS, PART_WORDS, ROWS_AT_ONCE, CELLS = 500_000, 500_000, 512, 250_000
#: Words that a task of the decomposition reads at least where there are many, as each one adds up a whole matrix.
TASK_WORDS = 16_000_000
#: Rows that such a matrix is cut into, to be added up by so many tasks.
SUM_PARTS = 16


def hashed(rows: DataFrame) -> DataFrame:
    """``rows`` with the hashes of all ``words`` in order, little-endian unsigned 32-bit integers, in place of ``text``."""
    others = [c for c in rows.columns if c != "text"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("text").to_pylist()
            for i, j in chunks(found, PART_CHARS):
                words, bounds = word_hashes(found[i:j])
                own = [words[a:b].tobytes() for a, b in zip(bounds.tolist(), bounds[1:].tolist(), strict=False)]
                yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(i, j - i) for c in others), pa.array(own, pa.binary())], names=[*others, "words"])

    return rows.select(*others, "text").mapInArrow(find, ", ".join([*(f"{c} {rows.schema[c].dataType.simpleString()}" for c in others), "words binary"]))


def _parts(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts with about ``PART_WORDS`` words: the first's place, all their words, and where each text's begin, with the end of the last."""
    found = column.to_pylist()
    for i, j in chunks(found, 4 * PART_WORDS):
        yield i, np.frombuffer(b"".join(found[i:j]), "<u4"), np.cumsum([0, *map(len, found[i:j])]) // 4


def _steps(bounds: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the steps of all texts begin, and whose they are."""
    count = -(-np.diff(bounds) // step)
    owner = np.repeat(np.arange(len(count)), count)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    return bounds[owner] + within * step, owner


def _places(starts: np.ndarray, ends: np.ndarray, count: int, none: int) -> np.ndarray:
    """``count`` places from each start on, and ``none`` from its end on."""
    at = starts[:, None] + np.arange(count)
    return np.where(at < ends[:, None], at, none)


def _row_sums(table: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each row of ``at`` the sum of the table's rows at those places."""
    found, at = np.empty((len(at), table.shape[1]), table.dtype), at.T.copy()
    more = np.empty((ROWS_AT_ONCE, table.shape[1]), table.dtype)
    for i in range(0, len(found), ROWS_AT_ONCE):
        total = found[i : i + ROWS_AT_ONCE]
        table.take(at[0, i : i + ROWS_AT_ONCE], axis=0, out=total, mode="clip")
        for places in at[1:, i : i + ROWS_AT_ONCE]:
            total += table.take(places, axis=0, out=more[: len(total)], mode="clip")
    return found


def _summed(rows: DataFrame, of_part: Callable[[np.ndarray, np.ndarray], np.ndarray], shape: tuple[int, ...], kind: str) -> np.ndarray:
    """The sum over all texts of ``of_part(words, bounds)``, an array of a fixed shape; tasks add up theirs as ``kind``."""

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(shape, kind)
        for batch in batches:
            for _, words, bounds in _parts(batch.column(0)):
                if len(words):
                    found += of_part(words, bounds)
        cut = [part.tobytes() for part in np.array_split(found, SUM_PARTS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(SUM_PARTS)), pa.array(cut)], names=["part", "sums"])

    def add(frame: pd.DataFrame) -> pd.DataFrame:
        sums = sum(np.frombuffer(s, kind).astype(np.float64) for s in frame["sums"])
        return pd.DataFrame({"part": frame["part"][:1], "sums": [sums.tobytes()]})

    found = rows.select("words").mapInArrow(total, "part long, sums binary").groupBy("part").applyInPandas(add, "part long, sums binary")
    parts = sorted((r.part, bytes(r.sums)) for r in found.collect())  # SUM_PARTS rows
    return np.concatenate([np.frombuffer(s) for _, s in parts]).reshape(shape)


def _spread(rows: DataFrame, weights: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The product of the matrix of all passages, transposed, with itself and ``basis``."""
    nothing = np.zeros((1, DIMENSIONS), np.float32)
    shared = rows.sparkSession.sparkContext.broadcast((np.append(weights, np.float32(0)), np.append(basis * weights[:, None], nothing, axis=0)))

    def multiply(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        weights, weighted = shared.value
        terms = (words % TERMS).astype(np.uint16)
        starts, owner = _steps(bounds, 2 * STEP)
        at = np.append(terms, np.uint16(TERMS))[_places(starts, bounds[owner + 1], 2 * STEP, len(terms))]
        latent = _row_sums(weighted, at) / ((weights[at] ** 2).sum(axis=1, keepdims=True) + 1e-12)
        # The passages of each term's words are summed in runs, and then the runs' sums, until a row for each term is left.
        at = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(terms))))[np.argsort(terms, kind="stable")]
        ends = np.cumsum(np.bincount(terms, minlength=TERMS))
        while True:
            runs, term = _steps(np.append(0, ends), 2 * STEP)
            latent = _row_sums(np.append(latent, nothing, axis=0), np.append(at, len(latent))[_places(runs, ends[term], 2 * STEP, len(at))])
            if len(np.unique(term)) == len(term):
                break
            at, ends = np.arange(len(term)), np.cumsum(np.bincount(term, minlength=TERMS))
        found = np.zeros((TERMS, DIMENSIONS), np.float32)
        found[term] = latent * weights[term, None]
        return found

    return _summed(rows, multiply, (TERMS, DIMENSIONS), "<f4")


def latent_terms(rows: DataFrame, items: DataFrame) -> np.ndarray:
    """The place of every term in the latent dimensions, weighted for sums over passages; the last row is for no term.

    ``rows`` and ``items`` hold ``words``.  The decomposition covers the
    passages of them all.  A random basis is turned towards the items first.
    """
    every = rows.select("words").union(items.select("words"))
    counts = _summed(every, lambda words, _: np.bincount(words % TERMS, minlength=TERMS), (TERMS,), "<f8")
    weights = np.log((counts.sum() + 2) / (counts + 1)).astype(np.float32)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    every = every.coalesce(cores * (1 + int(counts.sum()) // (cores * TASK_WORDS)))
    basis = np.random.default_rng(5).standard_normal((TERMS, DIMENSIONS)).astype(np.float32)
    basis = np.linalg.qr(_spread(items, weights, basis) + 1e-3 * basis)[0].astype(np.float32)
    # One product with all passages gives their leading dimensions and, against the basis, their sizes (Nystroem's method).
    product = _spread(every, weights, basis)
    sizes, turn = np.linalg.eigh(basis.T @ product)
    sizes = np.maximum(sizes, sizes.max(initial=0) * 1e-6 + 1e-12)
    found, scale, _ = np.linalg.svd(product @ (turn / np.sqrt(sizes)), full_matrices=False)
    scale = np.maximum(scale, scale.max(initial=0) * 1e-3 + 1e-6)
    return np.append(weights[:, None] * found / scale, np.zeros((1, DIMENSIONS)), axis=0).astype(np.float32)


def passages(latent: np.ndarray, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors of all passages, where they begin, and whose they are."""
    starts, owner = _steps(bounds, STEP)
    terms = np.append(words % TERMS, np.uint32(TERMS)).astype(np.int64)
    found = _row_sums(latent, terms[_places(starts, bounds[owner + 1], STEP, len(words))])
    goes_on = owner[1:] == owner[:-1]
    found[:-1] += found[1:] * goes_on[:, None]
    found /= np.sqrt(np.einsum("ij,ij->i", found, found))[:, None] + 1e-12
    return found, starts, owner


class Item:
    """A benchmark item's words, as places in bit masks."""

    def __init__(self, item_id, words: list[int], answer: list[int]):
        self.item_id, self.length, self.answer, self.places = item_id, len(words), answer, {}
        for i, word in enumerate(words):
            self.places[word] = self.places.get(word, 0) | 1 << i

    def common(self, words: list[int]) -> int:
        """The length of the longest common subsequence with other words."""
        free = full = (1 << self.length) - 1
        for word in words:
            if at := free & self.places.get(word, 0):
                free = (free + at | free - at) & full
        return self.length - free.bit_count()

    def held_by(self, words: list[int]) -> float:
        """The share of the item that the words hold, or 0 if that may be chance."""
        words = list(filter(self.places.__contains__, words))
        if len(words) < LIKELY * self.length:
            return 0.0
        share = self.common(words) / self.length
        if share >= SURE:
            return share
        rest = iter(words)
        return share if share >= LIKELY and all(word in rest for word in self.answer) else 0.0


def answer(text: str) -> str:
    """What follows the last question mark or ``answer:``, or else the last sentence."""
    asked = re.split(r"\?|\banswer\s*:", text, flags=re.IGNORECASE)[-1]
    sentences = [s for s in re.split(r"[.!?\n]", asked) if s.strip()]
    return asked if asked != text and sentences else (sentences or [""])[-1]


def index_items(rows: list[tuple], latent: np.ndarray) -> tuple:
    """Items, and the vector, item and first word of each of their passages."""
    rows = sorted(rows, key=str)
    words, bounds = word_hashes([text for _, text in rows])
    answers, ends = word_hashes([answer(text) for _, text in rows])
    items = [Item(name, words[a:b].tolist(), answers[c:d].tolist())
             for (name, _), a, b, c, d in zip(rows, bounds, bounds[1:], ends, ends[1:], strict=False)]
    # A passage at every step, and the last whole one.
    places = [sorted({*range(0, n - 2 * STEP + 1, STEP), max(0, n - 2 * STEP)}) if n >= LEAST_WORDS else [] for n in np.diff(bounds).tolist()]
    owner = np.repeat(np.arange(len(places)), np.array([len(p) for p in places], np.int64))
    first = np.array([at for p in places for at in p], np.int64)
    item_words = _passage_words(words, bounds[owner] + first, bounds[owner + 1])
    vectors = np.zeros((len(owner), DIMENSIONS), np.float32)
    for word in item_words.T:
        vectors += latent[np.where(word > 0, word % TERMS, TERMS)]
    vectors /= np.sqrt((vectors**2).sum(axis=1, keepdims=True)) + 1e-12
    return items, vectors.T.copy(), owner, first, item_words


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """For each place a hash of the ``length`` words that begin there."""
    count = max(0, len(words) - length + 1)
    found = np.zeros(count, np.uint64)
    for k in range(length):
        found = found * np.uint64(0x9E3779B97F4A7C15) + words[k : k + count]
    return found


def short_items(rows: list[tuple]) -> dict[int, dict[int, list[int]]]:
    """By number of words, the items under ``LEAST_WORDS`` words, as their places among the indexed ones by the hash of their words."""
    words, bounds = word_hashes([text for _, text in sorted(rows, key=str)])
    found: dict[int, dict[int, list[int]]] = {}
    for item, (start, end) in enumerate(zip(bounds.tolist(), bounds[1:].tolist(), strict=False)):
        if 0 < end - start < LEAST_WORDS:
            found.setdefault(end - start, {}).setdefault(int(run_hashes(words[start:end], end - start)[0]), []).append(item)
    return found


def held_word_for_word(short: dict[int, dict[int, list[int]]], words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """The texts that hold short items, with the items."""
    for length, items in short.items():
        hashes = run_hashes(words, length)
        for at in np.flatnonzero(np.isin(hashes, np.array(list(items), np.uint64))).tolist():
            text = int(np.searchsorted(bounds, at, side="right")) - 1
            if at + length <= bounds[text + 1]:
                yield from ((text, item) for item in items[int(hashes[at])])


def _passage_words(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The words of each passage, and 0 past its text's end."""
    at = starts[:, None] + np.arange(2 * STEP)
    return np.where(at < ends[:, None], words[np.minimum(at, len(words) - 1)], 0) if len(words) else np.zeros((0, 2 * STEP), np.uint32)


def _share_words(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether two passages have enough words in common."""
    a, b = a.T.copy(), b.T.copy()
    shared = np.zeros(a.shape, bool)
    for word in b:
        shared |= a == word
    return (shared & (a > 0)).sum(axis=0, dtype=np.uint8) >= SHARED_WORDS


def _near(vectors: np.ndarray, words: np.ndarray, others: np.ndarray, other_words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of passages that are close and have enough words in common."""
    count = max(1, others.shape[1])
    size = max(64, CELLS // count)
    cosines, close = np.empty((size, others.shape[1]), np.float32), np.empty((size, others.shape[1]), bool)
    found = [(np.zeros(0, int),) * 2]
    # Halves of hashes settle most pairs; 0 still means no word.
    half, other_half = (np.where(w > 0, w | 1, 0).astype(np.uint16) for w in (words, other_words))
    for i in range(0, len(vectors), size):
        rows = min(size, len(vectors) - i)
        np.greater_equal(np.matmul(vectors[i : i + size], others, out=cosines[:rows]), NEAR, out=close[:rows])
        near, other = np.divmod(np.flatnonzero(close[:rows]), count)
        near += i
        for j in range(0, len(near), 8192):
            a, b = near[j : j + 8192], other[j : j + 8192]
            alike = _share_words(half[a], other_half[b])
            a, b = a[alike], b[alike]
            alike = _share_words(words[a], other_words[b])
            found.append((a[alike], b[alike]))
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def search(rows: DataFrame, latent: np.ndarray, items: list[tuple], item_type: str) -> DataFrame:
    """``rows`` whose ``words`` hold one of the items, with their ids and the largest share held."""
    context = rows.sparkSession.sparkContext
    shared = context.broadcast((latent, index_items(items, latent), short_items(items)))  # TERMS terms and ITEMS items at most

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        latent, (items, others, item_of, first_word, item_words), short = shared.value
        for batch in batches:
            held: dict[int, dict[int, float]] = {}
            for i, words, bounds in _parts(batch.column("words")):
                for text, item in held_word_for_word(short, words, bounds):
                    held.setdefault(i + text, {})[item] = 1.0
                vectors, starts, owner = passages(latent, words, bounds)
                near, other = _near(vectors, _passage_words(words, starts, bounds[owner + 1]), others, item_words)
                tried = set()
                for text, item, start in zip(owner[near].tolist(), item_of[other].tolist(), (starts[near] - first_word[other]).tolist(), strict=True):
                    own = held.get(i + text, {})
                    if item in own or (text, item, start // STEP) in tried:
                        continue
                    tried.add((text, item, start // STEP))
                    room = STEP + items[item].length // 4
                    around = words[max(bounds[text], start - room) : min(bounds[text + 1], start + items[item].length + room)]
                    if share := items[item].held_by(around.tolist()):
                        held.setdefault(i + text, {})[item] = share
            at = sorted(held)
            names = [[items[k].item_id for k in sorted(held[t])] for t in at]
            columns = [batch.column(c).take(pa.array(at, pa.int64())) for c in ("doc_id", "text_key")]
            yield pa.RecordBatch.from_pydict({"doc_id": columns[0], "text_key": columns[1], "item_ids": pa.array(names, pa.list_(kind)),
                                              "share": pa.array([max(held[t].values()) for t in at], pa.float64())})

    from pyspark.sql.pandas.types import to_arrow_type

    kind = to_arrow_type(rows.sparkSession.createDataFrame([], f"x {item_type}").schema["x"].dataType)
    doc_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.select("doc_id", "text_key", "words").mapInArrow(find, f"doc_id {doc_type}, text_key long, item_ids array<{item_type}>, share double")


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold benchmark items: ``doc_id``, ``text_key``, ``item_ids`` and ``share``.

    ``share`` is the largest share of an item's words that the document holds
    in their order.  Case and marks don't count.  Clean documents have no row;
    nor have null and empty texts.  Repeated rows are found alike.  Items of
    fewer than eight words are found only word for word, so one of a single
    common word is found in many documents.  A large benchmark is searched in
    blocks of items, and then a document has a row for each block that it
    holds items of.
    """
    rows = kept(hashed(texts(docs).withColumn("text_key", F.xxhash64("text"))))
    items = benchmark.select("item_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    latent = latent_terms(rows, kept(hashed(items.select("text"))))
    blocks = 1 + items.count() * 5 // (4 * ITEMS)
    kind = items.schema["item_id"].dataType.simpleString()
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = [search(rows, latent, [tuple(r) for r in items.where(block == k).collect()], kind) for k in range(blocks)]
    return reduce(DataFrame.union, found)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All columns of the documents that hold no benchmark item."""
    found = kept(contaminated(docs, benchmark).select("text_key").distinct())
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(text).alias("text_key"))
    return rows.join(found, "text_key", "left_anti").select("row.*")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold items of the benchmark."""
    found = contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.drop("text_key")
