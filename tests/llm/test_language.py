"""The language of texts: the algorithm against all paths, and accuracy on texts made up from syllables."""

import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopflow.llm import language

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, score STRING, words STRING"
SYLLABLES = {"aa": ["ka", "lo", "mi", "ta"], "bb": ["sch", "ung", "ber", "ein"], "cc": ["é", "eux", "tion", "ou"]}


def speech(lang: str, words: int, seed: int) -> str:
    draw = random.Random(f"{lang}{seed}")
    return " ".join("".join(draw.choice(SYLLABLES[lang]) for _ in range(draw.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(k, speech(lang, 40, k), lang, "x", "x") for lang in SYLLABLES for k in range(60)]
    rows += [(500, None, "aa", "x", "x"), (501, "123", "bb", "x", "x"), (502, speech("aa", 9, 1), None, "x", "x")]
    return language.train(spark.createDataFrame(rows, SCHEMA))


def test_messages_against_all_paths(monkeypatch):
    monkeypatch.setattr(language, "LANE_WORDS", 3)
    draw = np.random.default_rng(4)
    odds, change = draw.random((8, 3)) + 0.01, draw.random((3, 3)) + 0.01
    starts = np.zeros(8, bool)
    starts[[0, 5]] = True
    found = language.chances(*language.messages(odds, change, starts))
    for first, end in ((0, 5), (5, 8)):
        total = np.zeros((end - first, 3))
        for path in itertools.product(range(3), repeat=end - first):
            weight = np.prod([odds[first + k, y] for k, y in enumerate(path)]) * np.prod([change[a, b] for a, b in zip(path, path[1:], strict=False)])
            total[np.arange(end - first), path] += weight
        assert np.allclose(found[first:end], total / total.sum(axis=1, keepdims=True))


def test_languages_and_switches_between_them(spark, model):
    texts = [speech("aa", 30, 900), speech("bb", 30, 901).upper(), f"{speech('cc', 30, 902)}!\n{speech('aa', 10, 903)}", speech("bb", 70_000, 904)]
    found = {r.doc_id: r for r in language.identify(spark.createDataFrame([(k, t, None, "x", "x") for k, t in enumerate(texts)], SCHEMA), model).collect()}
    assert [found[k].lang_pred for k in range(4)] == ["aa", "bb", "cc", "bb"]
    assert found[2].languages["aa"] == pytest.approx(0.25, abs=0.03) and found[2].score == pytest.approx(0.75, abs=0.03)


def test_odd_texts_have_a_defined_language(spark, model):
    texts = [None, "", " \n", "123 !? --", "漢字", "a"]
    docs = spark.createDataFrame([(k % 5 or None, t, "zz", "x", "x") for k, t in enumerate(texts)], SCHEMA)
    found = language.identify(docs, model).collect()
    assert sorted(r.lang_pred == "und" and r.score == 0 and not r.languages for r in found) == [False] * 2 + [True] * 4
    assert all(0 < r.score <= 1 for r in found if r.lang_pred != "und")
    untaught = language.identify(docs, language.train(docs.limit(0))).collect()
    assert {(r.lang_pred, r.score) for r in untaught} == {("und", 0.0)} and len(untaught) == len(texts)
    assert language.identify(docs.limit(0), model).count() == 0


def test_one_language_is_certain(spark):
    docs = spark.createDataFrame([(1, "only words", "aa", "x", "x")], SCHEMA)
    assert [(r.lang_pred, r.score) for r in language.identify(docs, language.train(docs)).collect()] == [("aa", 1.0)]


def test_held_out_documents(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, tables).where("held_out AND lang_pred != 'und'").join(docs, "doc_id")
    right, count = found.agg(F.sum((F.col("lang_pred") == F.col("lang")).cast("int")), F.count(F.lit(1))).first()
    assert count > 100 and right >= 0.98 * count
