"""Scores the quality of texts with a logistic regression on hashed word n-grams.

A text's features are its words, the forms of its words (``The`` and ``A.`` are
both a capital word), pairs of neighbouring words and pairs of forms, each
hashed to one of 2**18 places.  Follow-the-regularised-leader updates learn the
weights, most of which stay zero.  A score is a sparse dot product.
"""

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.common import read_table, texts
from shopflow.llm.labelled import examples, held_out
from shopflow.llm.words import WordTable, in_parts

PLACES = 1 << 18
#: What a word that repeats the one before it counts as.
REPEATED = 1
ACCEPTED = 0.3
PASSES = 4
#: Step size, its smoothing, and the two penalties of the updates.
ALPHA, BETA, L1, L2 = 1.0, 1.0, 0.02, 0.1
#: Features of a long text sum to SCALE, whatever its length; those of a text of
#: few words weigh less, so that it is judged with care.
SCALE, CARE = 64.0, 64

_FORMS = [(re.compile("[^\\W\\d_]+"), lambda m: "A" if m[0].isupper() else "a" if m[0].islower() else "Aa"), (re.compile("[0-9]+"), "9"), (re.compile(r"([^\w\s])\1+"), r"\1\1")]


def _describe(word: str) -> tuple[int, int]:
    form = word
    for pattern, to in _FORMS:
        form = pattern.sub(to, form)
    return crc32(word.lower().encode("utf-8", "replace")), crc32(form[:8].encode("utf-8", "replace"))


class NgramHasher:
    def __init__(self):
        self.table = WordTable(_describe, np.dtype([("word", "u4"), ("form", "u4")]))

    def features(self, part: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Places of all features (four to a word), and the number of words of each text."""
        values, counts = self.table.values(part)
        word, form = values["word"], values["form"]
        places = np.empty((len(word), 4), np.uint32)
        places[:, 0] = word
        places[:, 1] = form * np.uint32(2654435761)
        places[:, 2], places[:, 3] = word, form ^ np.uint32(77)
        places[1:, 2] ^= word[:-1] * np.uint32(2246822519)
        places[1:, 3] ^= form[:-1] * np.uint32(3266489917)
        places[1:, 3][word[1:] == word[:-1]] = REPEATED
        places ^= places >> np.uint32(15)
        return places & np.uint32(PLACES - 1), counts


def learn(rows: list[tuple[np.ndarray, np.ndarray, int]]) -> tuple[np.ndarray, float]:
    """Weights and bias from (places, values, label) by follow-the-regularised-leader updates."""
    z, n = np.zeros(PLACES + 1), np.zeros(PLACES + 1)

    def weights(at):
        found = -(z[at] - np.sign(z[at]) * L1) / ((BETA + np.sqrt(n[at])) / ALPHA + L2)
        return np.where(np.abs(z[at]) > L1, found, 0.0)

    order = np.random.default_rng(7)
    for _ in range(PASSES):
        for k in order.permutation(len(rows)):
            places, values, label = rows[k]
            at, x = np.append(places, PLACES), np.append(values, 1.0)
            w = weights(at)
            slope = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            sigma = (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / ALPHA
            z[at] += slope - sigma * w
            n[at] += slope * slope
    found = weights(np.arange(PLACES + 1))
    return found[:-1].astype(np.float32), float(found[-1])


def _sparse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hasher = NgramHasher()
    for frame in frames:
        for text, label in zip(frame["text"], frame["label"], strict=True):
            places, _ = hasher.features([text])
            at, times = np.unique(places, return_counts=True)
            values = (times * (SCALE / (CARE + places.size))).astype("<f4")
            yield pd.DataFrame({"places": [at.astype("<u4").tobytes()], "values": [values.tobytes()], "label": [label]})


def train(labelled: DataFrame) -> tuple[np.ndarray, float]:
    """Learns from ``text`` and ``label`` of a bounded sample of documents, whole texts included."""
    found = labelled.select("doc_id", "text", "label").mapInPandas(_sparse, "places binary, values binary, label int").collect()
    rows = sorted((r["places"], r["values"], r["label"]) for r in found)
    return learn([(np.frombuffer(p, "<u4"), np.frombuffer(v, "<f4").astype(np.float64), y) for p, v, y in rows])


def scorer(spark: SparkSession, model: tuple[np.ndarray, float]):
    """A function of a text column that gives how likely each text is of good quality."""
    shared = spark.sparkContext.broadcast(model)  # a fixed number of weights

    @F.pandas_udf("double")
    def score(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hasher, (weights, bias) = NgramHasher(), shared.value
        for column in columns:
            found = np.zeros(len(column))
            for i, j, part in in_parts(column.tolist()):
                places, counts = hasher.features(part)
                sums = np.concatenate([[0.0], np.cumsum(weights[places].sum(axis=1, dtype=np.float64))])
                ends = np.cumsum(counts)
                found[i:j] = (sums[ends] - sums[ends - counts]) * SCALE / (CARE + 4 * counts)
            yield pd.Series(1 / (1 + np.exp(-np.clip(found + bias, -30, 30))))

    return score


def score_quality(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """``doc_id`` and ``score`` of each document: how likely its text is of good quality.

    Whole texts count; an empty or null one gets the score of a text without
    features.  Repeated rows score alike.  Other columns are never looked at.
    """
    return texts(docs).select("doc_id", scorer(docs.sparkSession, model)("text").alias("score"))


def accepted(docs: DataFrame, model: tuple[np.ndarray, float], least: float = ACCEPTED) -> DataFrame:
    """The documents, with all their columns, whose score is ``least`` or more."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.where(scorer(docs.sparkSession, model)(text) >= least)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents from a model of the labelled ones."""
    model = train(examples(spark, tables_dir, "quality"))
    scores = score_quality(read_table(spark, tables_dir, "documents"), model)
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
