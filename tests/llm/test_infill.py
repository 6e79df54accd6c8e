"""Texts rearranged for filling in their middle, against cuts of plain strings."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopflow.llm import infill

SCHEMA = "doc_id BIGINT, text STRING, n STRING, form STRING, output STRING, draws STRING"
LETTERS = "ab Z.é漢\U0001f600\n0<"
DRAW = random.Random(2)
#: Odd texts, random ones of one to four bytes a character, and one of many bytes.
TEXTS = [None, "", " ", "word", "<P>", "a <S> b", "<P", "é", "\U0001f600" * 3, "İ ı ẞ", "word é " * 60_000]
TEXTS += ["".join(DRAW.choice(LETTERS) for _ in range(DRAW.randint(1, 60))) for _ in range(300)]


def expected(doc_id, text: str | None) -> tuple:
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.DOTALL)
    name = sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, rearranged, order = (int(name[k : k + 8], 16) for k in range(0, 32, 8))
    first, second = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:first], units[first:second], units[second:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or rearranged % 100 >= 90:
        return len(units), "plain", None, None, text
    if order % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_like_plain_strings(spark, monkeypatch):
    monkeypatch.setattr(infill, "CHUNK_BYTES", 3000)
    rows = [(None if i == 20 else i, t, "x", "x", "x", "x") for i, t in enumerate(TEXTS)]
    rows.append(rows[30])
    found = infill.fill_in_middle(spark.createDataFrame(rows, SCHEMA))
    text = infill.restored(F.col("output"), F.col("form")).alias("text")
    got = sorted(map(tuple, found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output", text).collect()), key=repr)
    assert got == sorted(((i, *expected(i, t), t or "") for i, t, *_ in rows), key=repr)
    assert {form for _, _, form, *_ in got} == {"plain", "psm", "spm"}


def test_no_documents_give_none(spark):
    assert infill.fill_in_middle(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("text", ["", "plain", "é", "aé漢\U0001f600b", "é" * 5 + "a" * 5])
def test_places_convert_both_ways(text):
    index = infill.ExceptionIndex(np.frombuffer(text.encode(), np.uint8))
    chars = np.arange(len(text) + 1)
    at = np.array([len(text[:k].encode()) for k in chars])
    assert (index.to_bytes(chars) == at).all() and (index.to_chars(at) == chars).all()
