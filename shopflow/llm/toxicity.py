"""Scores the toxicity of texts by their nearest labelled examples.

Texts are TF-IDF vectors over the terms that tell the labels apart best: words,
or the beginnings that inflected and compound words share.  An
inverted index holds the examples' weights by word, in blocks of examples with
the largest weight of each block.  These bound every block's cosines, so only
blocks that may hold one of the nearest examples are looked into, and what is
found is exact.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.common import read_table, texts
from shopflow.llm.labelled import examples, held_out
from shopflow.llm.words import WordTable, in_parts

TERMS = 512
#: The least chi-squared statistic of a term with the label.
TELLING = 50.0
BEGINNINGS = range(4, 9)
#: Words in fewer examples say nothing about others.
LEAST_EXAMPLES = 5
NEIGHBOURS = 15
BLOCK = 64
#: The vote of what examples without any of the words say.
PRIOR_VOTE = 0.5
TOXIC = 0.5


def _terms(word: str) -> list[str]:
    """The word in lower case without marks, and its beginnings, which end in ``*``."""
    word = "".join(c for c in word.lower() if c.isalpha())
    return [word, *(f"{word[:n]}*" for n in BEGINNINGS if len(word) >= n)] if word else []


def _term_table(terms: dict[str, int]) -> WordTable:
    """Gives each word the best of the terms that it has, or -1."""
    return WordTable(lambda w: min((terms[t] for t in _terms(w) if t in terms), default=-1), np.dtype(np.int16))


class BlockMaxIndex:
    """Labelled examples under their words; finds the nearest by exact cosine."""

    def __init__(self, vectors: np.ndarray, labels: np.ndarray, ids: np.ndarray):
        filled = vectors.any(axis=1)
        self.prior = (labels[~filled].sum() + labels.mean()) / ((~filled).sum() + 1) if len(labels) else 0.0
        # Like examples side by side keep the blocks' bounds tight.
        order = np.flatnonzero(filled)
        if len(order):
            order = order[np.lexsort((ids[order], vectors[order].argmax(axis=1)))]
        vectors, self.labels, self.ids = vectors[order], labels[order], ids[order]
        self.blocks = -(-len(order) // BLOCK)
        term, example = np.nonzero(vectors.T)
        self.example, self.weight = example, vectors[example, term]
        self.starts = np.searchsorted(term * self.blocks + example // BLOCK, np.arange(vectors.shape[1] * self.blocks + 1))
        padded = np.zeros((self.blocks * BLOCK, vectors.shape[1]), vectors.dtype)
        padded[: len(order)] = vectors
        self.most = padded.reshape(self.blocks, BLOCK, vectors.shape[1]).max(axis=1).T.copy()

    def _cosines(self, terms, weights, blocks):
        """Cosines with the examples of some blocks, from those blocks' postings alone."""
        lists = (terms[:, None] * self.blocks + blocks).ravel()
        size = self.starts[lists + 1] - self.starts[lists]
        at = np.repeat(self.starts[lists] - np.cumsum(size) + size, size) + np.arange(size.sum())
        place = np.repeat(np.tile(np.arange(len(blocks)), len(terms)), size) * BLOCK + self.example[at] % BLOCK
        parts = np.repeat(np.repeat(weights, len(blocks)), size) * self.weight[at]
        return np.bincount(place, parts, len(blocks) * BLOCK), (blocks[:, None] * BLOCK + np.arange(BLOCK)).ravel()

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the ``k`` nearest examples, nearest first; ties by place."""
        bounds = weights @ self.most[terms]
        ahead = np.argsort(-bounds, kind="stable")
        ahead = ahead[bounds[ahead] > 0]
        found, at = np.zeros(0), np.zeros(0, np.int64)
        size = 4
        while len(ahead) and (len(found) < k or bounds[ahead[0]] >= found[-1] - 1e-9):
            more, places = self._cosines(terms, weights, ahead[:size])
            found, at = np.concatenate([found, more]), np.concatenate([at, places])
            best = np.lexsort((at, -found))[:k]
            best = best[found[best] > 0]
            found, at, ahead, size = found[best], at[best], ahead[size:], size * 2
        return at, found

    def score(self, terms: np.ndarray, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """The nearest examples' vote, weighted by cosine, and which they were."""
        if not len(terms) or not self.blocks:
            return float(self.prior), np.zeros(0, np.int64)
        at, cosines = self.nearest(terms, weights)
        votes = cosines**4
        return float((votes @ self.labels[at] + PRIOR_VOTE * self.prior) / (votes.sum() + PRIOR_VOTE)), self.ids[at]


def _weights(times: np.ndarray, idf: np.ndarray) -> np.ndarray:
    found = (1 + np.log(times)) * idf
    return found / np.sqrt(found @ found)


def train(labelled: DataFrame) -> tuple[dict[str, int], np.ndarray, BlockMaxIndex]:
    """The words, their inverse document frequencies and the index of a bounded sample of examples."""
    rows = labelled.select(F.col("doc_id").cast("string").alias("doc_id"), "text", F.col("label").cast("int").alias("label"))

    def list_terms(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for text, label in zip(frame["text"], frame["label"], strict=True):
                if found := sorted({t for w in set(text.split()) for t in _terms(w)}):
                    yield pd.DataFrame({"term": found, "label": label})

    total, toxic = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    counts = rows.mapInPandas(list_terms, "term string, label int").groupBy("term").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("toxic"))
    # Chi-squared of a term with the label, for terms that toxic examples have more often.
    share = (toxic + 1) / (total + 2)
    more = F.col("toxic") - F.col("n") * share
    apart = more * more / (F.col("n") * (1 - F.col("n") / (total + 1)) * share * (1 - share))
    top = counts.where((F.col("n") >= LEAST_EXAMPLES) & (more > 0) & (apart >= TELLING)).orderBy(apart.desc(), "term").limit(TERMS).collect()
    terms = {r["term"]: i for i, r in enumerate(top)}
    idf = np.array([np.log((1 + total) / r["n"]) for r in top])

    def count_terms(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = _term_table(terms)
        for frame in frames:
            found = [table.values([text])[0] for text in frame["text"]]
            times = [np.bincount(own[own >= 0], minlength=len(terms)).tolist() for own in found]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "label": frame["label"], "times": times})

    found = sorted(map(tuple, rows.mapInPandas(count_terms, "doc_id string, label int, times array<long>").collect()))
    vectors = np.array([times for _, _, times in found], float).reshape(len(found), len(terms))
    for v in vectors:
        if (at := np.flatnonzero(v)).size:
            v[at] = _weights(v[at], idf[at])
    return terms, idf, BlockMaxIndex(vectors, np.array([y for _, y, _ in found], float), np.array([n for n, _, _ in found], object))


def score_toxicity(docs: DataFrame, model) -> DataFrame:
    """``doc_id``, ``score`` and ``evidence``, the ids of the nearest examples.

    The score is how likely a text is toxic.  Whole texts count.  A text with
    none of the words, empty and null ones included, gets the share of toxic
    examples among such texts; so do all texts where the examples are too few to
    tell any word, and without examples that share is 0.  Repeated rows score alike; other columns are
    never looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the number of examples
    rows = texts(docs)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms, idf, index = shared.value
        table = _term_table(terms)
        for frame in frames:
            scores, evidence = [], []
            for _, _, part in in_parts(frame["text"].tolist()):
                values, counts = table.values(part)
                ends = np.cumsum(counts)
                for end, count in zip(ends, counts, strict=True):
                    own = values[end - count : end]
                    at, times = np.unique(own[own >= 0], return_counts=True)
                    value, ids = index.score(at.astype(np.int64), _weights(times, idf[at]) if len(at) else times)
                    scores.append(value)
                    evidence.append(list(ids[:3]))
            yield pd.DataFrame({"doc_id": frame["doc_id"], "score": scores, "evidence": evidence})

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(score, f"doc_id {kind}, score double, evidence array<string>")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity scores of all documents from the labelled ones nearest to each."""
    model = train(examples(spark, tables_dir, "toxic"))
    scores = score_toxicity(read_table(spark, tables_dir, "documents"), model)
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), "evidence")
