"""Taste vectors against a small dense solution, and the products recommended from them."""

import numpy as np
import pytest

from shopflow.operators import recommendations


@pytest.fixture(scope="module")
def met(spark):
    draw = np.random.default_rng(6)
    pairs = {(int(c), int(p)) for c in range(40) for p in draw.choice(30, 6, replace=False) if (c + p) % 3 or c == 1}
    rows = [(f"c{c:02}", f"p{p:02}", 1 + (c * p) % 4, (c + p) % 2 == 0) for c, p in sorted(pairs)]
    return spark.createDataFrame(rows, "customer STRING, product STRING, times BIGINT, bought BOOLEAN")


@pytest.fixture(scope="module")
def vectors(met):
    return recommendations.taste_vectors(met).persist()


def loss(x, y, times):
    return ((1 + times) * ((times > 0) - x @ y.T) ** 2).sum() + 0.1 * (
        ((times > 0).sum(1) * (x**2).sum(1)).sum() + ((times > 0).sum(0) * (y**2).sum(1)).sum())


def solved(y, times):
    return np.stack([np.linalg.solve((y.T * (1 + r)) @ y + 0.1 * (r > 0).sum() * np.eye(10), ((1 + r) * (r > 0)) @ y) for r in times])


def test_loss_is_near_the_lowest(met, vectors):
    found = {kind: {r.id: np.array(r.vector) for r in vectors.where(f"kind = '{kind}'").collect()} for kind in ("customer", "product")}
    names = {kind: sorted(own) for kind, own in found.items()}
    times = np.zeros((len(names["customer"]), len(names["product"])))
    for r in met.collect():
        times[names["customer"].index(r.customer), names["product"].index(r.product)] = r.times
    own = loss(*(np.stack([found[k][n] for n in names[k]]) for k in ("customer", "product")), times)
    best = []
    for seed in range(5):
        y = np.random.default_rng(seed).standard_normal((times.shape[1], 10))
        for _ in range(200):
            x = solved(y, times)
            y = solved(x, times.T)
        best.append(loss(x, y, times))
    assert own <= 1.05 * min(best)


def test_ten_best_products_not_bought_yet(met, vectors):
    liked = {r.id: np.array(r.vector) for r in vectors.where("kind = 'product'").collect()}
    bought = {(r.customer, r.product) for r in met.where("bought").collect()}
    want = set()
    for r in vectors.where("kind = 'customer'").collect():
        left = sorted((-(np.array(r.vector) @ v), p) for p, v in liked.items() if (r.id, p) not in bought)
        want |= {(r.id, k, p) for k, (_, p) in enumerate(left[:10], 1)}
    for at_once in (7, 1000):
        found = recommendations.recommend(vectors, met, products_at_once=at_once).collect()
        assert {(r.CustomerId, r.rank, r.ProductId) for r in found} == want


def test_nothing_met_gives_no_vectors(met):
    assert recommendations.taste_vectors(met.limit(0)).count() == 0


class Counted(np.ndarray):
    """Vectors that count the products they are multiplied with."""

    scored = 0

    def __matmul__(self, other):
        Counted.scored += len(self) * other.shape[1]
        return np.asarray(self) @ np.asarray(other)


def test_best_products_without_scoring_all():
    draw = np.random.default_rng(4)
    tastes = draw.standard_normal((60, 10))
    liked = draw.standard_normal((20_000, 10)) * (1 + np.arange(20_000))[:, None] ** -0.7
    liked = liked[np.argsort(-np.linalg.norm(liked, axis=1), kind="stable")]
    liked[5] = liked[4]  # a tie
    numbers = draw.permutation(len(liked))
    bought = [None if k % 3 else numbers[: k % 7].tolist() + [10**6] for k in range(60)]
    customer, place, _ = recommendations.best_products(tastes.view(Counted), bought, np.full(60, -np.inf), numbers, liked, 10)
    for k, taste in enumerate(tastes):
        liking = (liked @ taste).round(12)
        left = [p for p in np.lexsort((numbers, -liking)) if numbers[p] not in (bought[k] or ())][:10]
        assert place[customer == k].tolist() == left
    assert 0 < Counted.scored < 0.1 * len(tastes) * len(liked)
