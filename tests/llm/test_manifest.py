"""The manifest's hashes and proofs against a tree built from lists."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from shopflow.llm import manifest

SCHEMA = "doc_id BIGINT, source STRING, lang STRING, n_chars BIGINT, text STRING, root STRING, place STRING, block STRING, leaves STRING"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def tree(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][k : k + 16])) for k in range(0, len(levels[-1]), 16)])
    return levels


def proof(levels: list[list[str]], place: int) -> str:
    found = ""
    for level in levels[:-1]:
        run = place // 16 * 16
        found += "".join(node for k, node in enumerate(level[run : run + 16], run) if k != place)
        place //= 16
    return found


def expected(rows: list[tuple]) -> list[tuple]:
    by_source = defaultdict(list)
    for row in rows:
        by_source[row[1]].append(row)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    ordered = {s: sorted(by_source[s], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for s in sources}
    trees = {s: tree([leaf(r) for r in ordered[s]]) for s in sources}
    top = tree([trees[s][-1][0] for s in sources])
    return [(row[0], row[1], leaf(row), trees[s][-1][0], top[-1][0], digest(proof(trees[s], place) + proof(top, k)), top[-1][0], True)
            for k, s in enumerate(sources) for place, row in enumerate(ordered[s])]


def documents(sizes: dict) -> list[tuple]:
    rows = [(k * 7 % 100_003, source, None if k % 5 == 0 else "en", k, None if k % 9 == 0 else f"text é {k}") for source, n in sizes.items() for k in range(n)]
    return [(*row, "x", "x", "x", "x") for row in rows]


@pytest.mark.parametrize("sizes,alone", [
    ({"one": 1}, 3), ({"a": 17, "B": 1, None: 3, "é": 16}, 3), ({"hot": 5000, "": 257, "x": 256}, 1), ({"hot": 5000}, 3), ({f"s{k}": 1 + k % 3 for k in range(40)}, 3),
], ids=["lone leaf", "few sources", "small blocks", "two blocks", "many sources"])
def test_proofs_match_a_tree_of_lists(spark, sizes, alone):
    rows = documents(sizes)
    found = manifest.merkle_manifest(spark.createDataFrame(rows, SCHEMA), block_levels_alone=alone)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected(rows), key=repr)


def test_odd_rows_have_a_place(spark):
    row = (None, None, None, None, "", "x", "x", "x", "x")
    rows = [row, row, (None, None, None, None, None, *"xxxx"), (3, None, "en", 1, "a", *"xxxx"), (3, None, "en", 1, "b", *"xxxx")]
    found = manifest.merkle_manifest(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(expected(rows), key=repr)
    assert manifest.merkle_manifest(spark.createDataFrame([], SCHEMA)).count() == 0


def test_only_changed_documents_fail(spark):
    docs = spark.createDataFrame(documents({"a": 300, "b": 20}), SCHEMA)
    changed = manifest.leaf(*(F.upper("text") if c == "text" else F.col(c) for c in manifest.FIELDS))
    found = manifest.merkle_manifest(docs, F.when(F.col("doc_id") % 3 == 0, changed)).join(docs.select("doc_id", "source", "text"), ["doc_id", "source"])
    assert found.where("verified != (doc_id % 3 != 0 OR text IS NULL)").count() == 0
