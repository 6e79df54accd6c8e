"""The latent dimensions of a corpus's terms."""

import numpy as np
from pyspark.sql import functions as F

from shopflow.llm import decontaminate


def test_rare_themes_have_a_place_of_their_own(spark):
    themes = [" ".join(f"w{k}x{i}" for i in range(16)) for k in range(100)]
    texts = spark.createDataFrame([(themes[k % 100],) for k in range(1000)], "text STRING")
    items = texts.limit(1).withColumn("text", F.lit(themes[0]))
    latent = decontaminate.latent_terms(decontaminate.hashed(texts), decontaminate.hashed(items))
    found, _, _ = decontaminate.passages(latent, *decontaminate.word_hashes(themes))
    found = found[::2]  # each theme fills the passage at its start
    cosines = np.abs(found @ found.T)
    assert np.allclose(np.diag(cosines), 1, atol=1e-3)
    assert (cosines - np.diag(np.diag(cosines))).max() < 0.5


def test_products_with_all_passages_against_dense_ones(spark):
    draw = np.random.default_rng(2)
    texts = [" ".join(f"w{i}" for i in draw.zipf(1.5, n) % 500) for n in (1, 15, 16, 17, 900, 40)] + [""]
    rows = decontaminate.hashed(spark.createDataFrame([(t,) for t in texts], "text STRING"))
    weights = draw.random(decontaminate.TERMS).astype(np.float32) + 1
    basis = draw.standard_normal((decontaminate.TERMS, decontaminate.DIMENSIONS)).astype(np.float32)
    want = np.zeros(basis.shape)
    for text in filter(None, texts):
        terms = decontaminate.word_hashes([text])[0] % decontaminate.TERMS
        for at in range(0, len(terms), 16):
            passage = np.zeros(decontaminate.TERMS)
            np.add.at(passage, terms[at : at + 16], weights[terms[at : at + 16]])
            passage /= np.sqrt((weights[terms[at : at + 16]] ** 2).sum())
            want += passage[:, None] * (passage @ basis)
    assert np.allclose(decontaminate._spread(rows, weights, basis), want, atol=1e-3)
