"""Tells the language of texts, word by word, with a linear-chain conditional random field.

A word speaks for a language through its beginnings and ends, the character
n-grams in it and the word itself; learned transitions tell how seldom the
language changes from one word to the next.  The forward-backward algorithm
gives each word's chance of being in each language, so a text may switch
languages anywhere.  The language of most words is that of the text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.common import read_table, texts
from shopflow.llm.words import WordTable, in_parts

UNKNOWN = "und"
FOLDS, HELD_OUT_FOLD = 4, 2
#: The model learns from one run of words of each of about so many documents of every language.
RUNS_PER_LANGUAGE, RUN_WORDS = 1000, 24
FEATURE_BITS = 16
FEATURES = 1 << FEATURE_BITS
AFFIXES, NGRAMS = range(1, 5), (2, 3)
PASSES, RATE, DECAY = 30, 0.2, 1e-4
#: The least log-odds of a word's language, so that no single word rules one out.
LEAST = -20.0
#: Words that one lane of the forward-backward algorithm handles one after the other.
LANE_WORDS = 256

_FACTORS = np.random.default_rng(17).integers(0, 1 << 63, 8, np.uint64) | np.uint64(1)


def letters(word: str) -> str:
    """The word's letters in lower case."""
    word = word.lower()
    return word if word.isalpha() else "".join(filter(str.isalpha, word))


def _feature(values: np.ndarray, kind: int) -> np.ndarray:
    mixed = (values + np.uint64(kind)) * _FACTORS[0]
    return ((mixed ^ mixed >> np.uint64(31)) * _FACTORS[1] >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all words, and where each word's begin.

    There is a column for each character of the words, which must not be empty.
    Its rows are the n-grams that begin there, the affixes that end or begin
    there, and the word itself at its first character; ``FEATURES`` stands for
    none.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths)
    starts = ends - lengths
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    left = np.repeat(ends, lengths) - np.arange(len(codes))
    found = np.full((len(NGRAMS) + 3, len(codes)), FEATURES)
    grams = np.zeros(len(codes), np.uint64)
    for n in range(1, max(*AFFIXES, *NGRAMS) + 1):
        grams[: len(codes) - n + 1] += codes[n - 1 :] * _FACTORS[n]
        if n in NGRAMS:
            whole = left >= n
            found[NGRAMS.index(n), whole] = _feature(grams[whole], 0)
        if n in AFFIXES:
            long = lengths >= n
            found[-3, starts[long] + n - 1] = _feature(grams[starts[long]], 1)
            found[-2, ends[long] - n] = _feature(grams[ends[long] - n], 2)
    place = np.arange(len(codes)) - np.repeat(starts, lengths)
    spread = (codes + np.uint64(1)) * (place.astype(np.uint64) * _FACTORS[2] | np.uint64(1))
    found[-1, starts] = _feature(np.add.reduceat(spread, starts), 3)
    return found, starts


def scores(weights: np.ndarray, found: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sum of the weights of each word's features, by language."""
    return np.add.reduceat(np.concatenate([weights, np.zeros_like(weights[:1])])[found].sum(axis=0), starts)


def messages(odds: np.ndarray, change: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each word's label hears from the words up to it, and from those after it.

    ``odds`` has a row for each word, ``change`` the weight of each step between
    labels, and ``starts`` says where a text begins.  The product of both
    results, row by row, is in proportion to the labels' chances.

    The words are cut into lanes that go ahead side by side.  The product of a
    lane's steps shows what it makes of any message, so the messages between
    lanes are known before the words inside them are worked out.
    """
    count, labels = odds.shape
    lanes = -(-count // LANE_WORDS)
    padded = np.ones((lanes * LANE_WORDS, labels))
    padded[:count] = odds
    begins = np.ones(lanes * LANE_WORDS, bool)
    begins[:count] = starts
    # Lanes come last, where numpy works through them fastest.
    steps = np.ascontiguousarray(padded.reshape(lanes, LANE_WORDS, labels).transpose(1, 2, 0))
    begins = np.ascontiguousarray(begins.reshape(lanes, LANE_WORDS).T)
    begins = [np.flatnonzero(row) for row in begins]

    whole = np.repeat(np.eye(labels)[:, :, None], lanes, axis=2)
    for own, begin in zip(steps, begins, strict=True):
        ahead = (change.T @ whole.reshape(labels, -1)).reshape(whole.shape)
        ahead[:, :, begin] = whole[:, :, begin].sum(axis=0)
        whole = ahead * own[:, None]
        whole /= whole.sum(axis=(0, 1))
    whole = np.ascontiguousarray(whole.transpose(2, 0, 1))
    left, right = np.ones((lanes, labels)), np.ones((lanes, labels))
    for k in range(1, lanes):
        left[k] = whole[k - 1] @ left[k - 1]
        left[k] /= left[k].sum()
    for k in range(lanes - 2, -1, -1):
        right[k] = right[k + 1] @ whole[k + 1]
        right[k] /= right[k].sum()

    before, after, left, right = np.empty_like(steps), np.empty_like(steps), left.T, right.T
    for s in range(LANE_WORDS):
        left = change.T @ left
        left[:, begins[s]] = 1.0
        left *= steps[s]
        left /= left.sum(axis=0)
        before[s] = left
    for s in range(LANE_WORDS - 1, -1, -1):
        after[s] = right
        right = change @ (right * steps[s])
        right[:, begins[s]] = 1.0
        right /= right.sum(axis=0)
    return tuple(m.transpose(2, 0, 1).reshape(-1, labels)[:count] for m in (before, after))


def chances(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    found = before * after
    return found / found.sum(axis=1, keepdims=True)


@dataclass
class LanguageModel:
    """Weights of features by language, and of changes from one language to another."""

    languages: list[str]
    weights: np.ndarray
    changes: np.ndarray


class OddsTable(WordTable):
    """Gives each word its odds by language and whether it has letters."""

    def __init__(self, model: LanguageModel):
        self.model = model
        super().__init__(None, np.dtype([("odds", np.float32, (len(model.languages),)), ("spoken", bool)]))

    def described(self, words: list[str]) -> np.ndarray:
        words = list(map(letters, words))
        found = np.ones(len(words), self.dtype)
        found["spoken"] = spoken = np.fromiter(map(bool, words), bool, len(words))
        if spoken.any() and self.model.languages:
            found["odds"][spoken] = _odds(scores(self.model.weights, *features(list(filter(None, words)))))
        return found


def _odds(found: np.ndarray) -> np.ndarray:
    return np.exp(np.maximum(found - found.max(axis=-1, keepdims=True), LEAST))


def fit(runs: list[tuple[str, list[str]]], seed: int = 3) -> LanguageModel:
    """Learns from runs of words of one language each.

    Runs of all languages follow each other at random, as in text that switches
    between them, and the chance of all labels together is raised step by step.
    """
    languages = sorted({language for language, _ in runs})
    order = np.random.default_rng(seed).permutation(len(runs))
    runs = [runs[k] for k in order]
    labels = np.repeat([languages.index(language) for language, _ in runs], [len(words) for _, words in runs]).astype(np.int64)
    known: dict[str, int] = {}
    words = np.array([known.setdefault(word, len(known)) for _, own in runs for word in own], np.int64)
    weights, changes = np.zeros((FEATURES, len(languages))), np.zeros((len(languages),) * 2)
    if not len(words):
        return LanguageModel([], weights, changes)
    found, first = features(list(known))
    owner = np.repeat(np.arange(len(known)), np.diff(np.append(first, found.shape[1])))
    starts = np.zeros(len(words), bool)
    starts[0] = True
    right = np.eye(len(languages))[labels]
    steps = right[:-1].T @ right[1:]
    squares = [np.full(weights.shape, 1e-8), np.full(changes.shape, 1e-8)]
    for _ in range(PASSES):
        odds = _odds(scores(weights, found, first))[words]
        change = np.exp(changes)
        before, after = messages(odds, change, starts)
        missing = right - chances(before, after)
        heard = odds[1:] * after[1:]
        heard /= ((before[:-1] @ change) * heard).sum(axis=1, keepdims=True)
        by_word = np.stack([np.bincount(words, m, len(known)) for m in missing.T])
        by_feature = [sum(np.bincount(row, m[owner], FEATURES + 1) for row in found)[:FEATURES] for m in by_word]
        ahead = np.stack(by_feature, axis=1) - DECAY * len(words) / FEATURES * weights
        for values, step, square in zip((weights, changes), (ahead, steps - change * (before[:-1].T @ heard)), squares, strict=True):
            square += step**2
            values += RATE * step / np.sqrt(square)
    return LanguageModel(languages, weights.astype(np.float32), changes)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the quarter that the model never learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def train(docs: DataFrame, runs_per_language: int = RUNS_PER_LANGUAGE) -> LanguageModel:
    """A model of all languages that ``lang`` names, from a bounded sample of the documents.

    A document of the sample gives the words that follow one another from some
    place in it.  Documents without a language or without letters teach nothing.
    """
    known = docs.where(F.col("lang").isNotNull()).select("doc_id", F.col("lang").cast("string").alias("lang"), "text")
    shares = known.groupBy("lang").agg(F.least(F.lit(1.0), runs_per_language / F.count(F.lit(1))).alias("share"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1_000_000))
    # One row for each language.
    sample = known.join(F.broadcast(shares), "lang").where(draw < F.col("share") * 1_000_000)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, at in zip(batch.column("text").to_pylist(), batch.column("draw").to_pylist(), strict=True):
                words = text.split()
                start = at % max(1, len(words) - RUN_WORDS + 1)
                found.append([w for w in map(letters, words[start : start + RUN_WORDS]) if w])
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(found, pa.list_(pa.string()))], names=["lang", "words"])

    rows = sample.select("lang", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), draw.alias("draw"))
    runs = rows.mapInArrow(cut, "lang string, words array<string>").where(F.size("words") > 0)
    return fit(sorted((r.lang, r.words) for r in runs.collect()))  # runs_per_language of each language at most


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per document: ``doc_id``, ``lang_pred``, ``score`` and ``languages``.

    ``languages`` maps each language to its share of the text's words, and
    ``score`` is the largest share.  Whole texts count.  Null and empty texts
    and those without letters are ``und`` with a score of 0 and no languages,
    as are all texts where no language was learned.  Ties go to the language
    first in the alphabet.  Repeated rows are told alike; no rows give no rows;
    other columns are never looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # FEATURES weights for each language
    rows = texts(docs)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        table, change, names = OddsTable(model), np.exp(model.changes), np.array([*model.languages, UNKNOWN])
        for batch in batches:
            for i, j, part in in_parts(batch.column("text").to_pylist()):
                words, counts = table.values(part)
                upto = np.concatenate([[0], np.cumsum(words["spoken"])])[np.concatenate([[0], np.cumsum(counts)])]
                filled = np.flatnonzero(np.diff(upto)) if model.languages else np.zeros(0, np.int64)
                share, best = np.zeros((len(part), len(model.languages))), np.full(len(part), len(model.languages))
                if len(filled):
                    first, odds = upto[filled], words["odds"][words["spoken"]]
                    starts = np.zeros(len(odds), bool)
                    starts[first] = True
                    found = chances(*messages(odds, change, starts))
                    share[filled] = np.add.reduceat(found, first) / np.diff(upto)[filled, None]
                    best[filled] = share[filled].argmax(axis=1)
                score = np.minimum(share.max(axis=1, initial=0.0), 1.0)
                spoken = [dict(zip(model.languages, own, strict=True)) if own.any() else {} for own in share]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i), pa.array(names[best]), pa.array(score), pa.array(spoken, pa.map_(pa.string(), pa.float64()))],
                    names=["doc_id", "lang_pred", "score", "languages"])

    return rows.mapInArrow(label, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, languages map<string, double>")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of all documents, learnt from three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    found = identify(docs, train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages")
