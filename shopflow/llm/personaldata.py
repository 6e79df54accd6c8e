"""Finds personal data in texts: e-mail and IP addresses, card and phone numbers.

Patterns find what is written by the book.  A character tagger, trained on what
the patterns find in a sample of the corpus, adds spans of the same make that
the patterns pass over, such as phone numbers without a plus sign.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.common import read_table, texts
from shopflow.llm.tagger import WINDOW, Tagger, sorts

KINDS = ["email", "ip", "card", "phone"]
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
#: Digit runs are taken whole, which finds the same as trying each digit as a start.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TELLING = re.compile("[0-9@]")
#: The tagger learns from about so many documents that hold a digit or an at sign.
EXAMPLES = 3000
#: Digits and at signs this close belong together; so much text around them is looked at.
GAP, AROUND = 12, 24
#: Digits that a span without an at sign has at least.
DIGITS = 7


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if "0" <= c <= "9"]


def _is_card(text: str) -> bool:
    digits = _digits(text)[::-1]
    return 12 <= len(digits) <= 19 and (sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])) % 10 == 0


def _is_address(text: str) -> bool:
    return all(len(n.lstrip("0")) <= 3 and int(n) <= 255 for n in text.split("."))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
        done = found.end() if found else at + 1
        at = text.find("@", done)


def by_pattern(text: str) -> list[tuple[int, int, int]]:
    """Spans (start, kind, end) that the patterns find, in order."""
    if not TELLING.search(text):
        return []
    found = [(a, 0, b) for a, b in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if _is_address(m[0])]
    found += [(m.start(), 2, m.end()) for m in CARD.finditer(text) if _is_card(m[0])]
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def places(text: str, known: list[tuple[int, int, int]], covered: bool = False) -> list[tuple[int, int]]:
    """Where the text has digits or at signs enough for a span, with some text around.

    Unless ``covered``, places that the known spans cover are left out, as no
    further span fits there.
    """
    sort = sorts(text)
    marks = (sort == 3) | (sort == sorts("@")[0])
    if not covered:
        for start, _, end in known:
            marks[start:end] = False
    at = np.flatnonzero(marks)
    groups = np.split(at, np.flatnonzero(np.diff(at) > GAP) + 1) if len(at) else []
    return [(max(0, int(g[0]) - AROUND), int(g[-1]) + 1 + AROUND) for g in groups if len(g) >= DIGITS or "@" in text[g[0] : g[-1] + 1]]


def _learn_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        xs, ys = [], []
        for text in batch.column(0).to_pylist():
            spans = by_pattern(text)
            tags = np.zeros(len(text) + WINDOW, np.uint8)
            for start, kind, end in spans:
                if not tags[start:end].any():
                    tags[start:end], tags[start] = 2 * kind + 2, 2 * kind + 1
            sort = np.append(sorts(text), np.zeros(WINDOW, np.int64)).astype(np.uint8)
            for start, end in places(text, spans, covered=True):
                for at in range(start, max(start + 1, end - WINDOW), WINDOW):
                    x, y = sort[at : at + WINDOW].copy(), tags[at : at + WINDOW].copy()
                    xs.append(x.tobytes())
                    ys.append(y.tobytes())
                    # A phone number stays one when its plus sign is left out.
                    first = np.flatnonzero(y == 7)
                    if len(first) and (first < WINDOW - 1).all():
                        x[first], y[first], y[first + 1] = sorts(" ")[0], 0, 7
                        xs.append(x.tobytes())
                        ys.append(y.tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(xs, pa.binary()), pa.array(ys, pa.binary())], names=["x", "y"])


def train(docs: DataFrame) -> Tagger | None:
    """A tagger trained on what the patterns find in a bounded sample of documents."""
    rows = texts(docs).where(F.col("text").rlike("[0-9@]")).select("text")
    share = min(1.0, EXAMPLES / max(1, rows.count()))
    sample = rows.where(F.pmod(F.xxhash64("text", F.lit(2)), F.lit(1_000_000)) < int(share * 1_000_000))
    found = sorted((bytes(r.x), bytes(r.y)) for r in sample.mapInArrow(_learn_windows, "x binary, y binary").distinct().collect())
    if not any(any(y) for _, y in found):
        return None
    x, y = (np.frombuffer(b"".join(part), np.uint8).reshape(-1, WINDOW).T.astype(np.int64) for part in zip(*found, strict=True))
    tagger = Tagger(len(KINDS))
    tagger.learn(x, y)
    return tagger


def checked(text: str, start: int, kind: int, end: int) -> list[tuple[int, int, int]]:
    """What of a tagged span keeps its kind's rules: as many digits, and a card's check digit.

    Card numbers side by side are cut apart at the blanks and dashes between
    their groups of digits.
    """
    own = text[start:end]
    if own != own.strip():
        return []
    if kind == 0:
        return [(start, kind, end)] if "@" in own[1:-1] else []
    if kind == 1:
        return [(start, kind, end)] if IP.fullmatch(own) and _is_address(own) else []
    if kind == 3:
        return [(start, kind, end)] if 9 <= len(_digits(own)) <= 15 else []
    groups, found, first = [m.span() for m in re.finditer("[0-9]+", own)], [], 0
    while first < len(groups):
        a = groups[first][0]
        ends = [k for k in range(first, len(groups)) if len(_digits(own[a : groups[k][1]])) <= 19 and _is_card(own[a : groups[k][1]])]
        if ends:
            found.append((start + a, kind, start + groups[ends[-1]][1]))
        first = ends[-1] + 1 if ends else first + 1
    return found


def _added(tagger: Tagger, found: list[tuple[str, list[tuple[int, int, int]]]]) -> list[list[tuple[int, int, int]]]:
    """What the tagger finds beside the known spans of each text."""
    spots = [(k, a, b) for k, (text, spans) in enumerate(found) for a, b in places(text, spans)]
    more = [[] for _ in found]
    for (k, start, _), tags in zip(spots, tagger.tag([sorts(found[k][0][a:b]) for k, a, b in spots]), strict=True):
        text, spans = found[k]
        for at in np.flatnonzero(tags % 2 == 1).tolist():
            end = at + 1
            while end < len(tags) and tags[end] == tags[at] + 1:
                end += 1
            kind, a, b = int(tags[at]) // 2, start + at, start + end
            for span in checked(text, a, kind, b):
                if not any(span[0] < e and s < span[2] for s, _, e in spans + more[k]):
                    more[k].append(span)
    return more


def find_personal_data(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """``doc_id``, ``found`` (spans by pattern) and ``spans`` (with those of the tagger), and counts by pattern.

    A span is written ``kind:start:end`` in characters of the whole text, the
    end exclusive; spans are in order of start, then kind, joined by commas.
    Null and empty texts have none.  Repeated rows are found alike.
    """
    rows = texts(docs)
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    counts = [f"n_{kind}" for kind in KINDS]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(text, by_pattern(text)) for text in batch.column(1).to_pylist()]
            spans = [own for _, own in found]
            if shared.value:
                telling = [k for k, (text, _) in enumerate(found) if TELLING.search(text)]
                for k, more in zip(telling, _added(shared.value, [found[k] for k in telling]), strict=True):
                    spans[k] = sorted(spans[k] + more)
            by_kind = [pa.array([sum(s[1] == k for s in own) for _, own in found], pa.int64()) for k in range(len(KINDS))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *by_kind, pa.array([written(own) for _, own in found], pa.string()), pa.array(map(written, spans), pa.string())],
                names=["doc_id", *counts, "found", "spans"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(find, f"doc_id {kind}, {', '.join(f'{c} long' for c in counts)}, found string, spans string")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents; a digest stands for what the patterns find."""
    docs = read_table(spark, tables_dir, "documents")
    found = find_personal_data(docs, train(docs))
    return found.select("doc_id", *(f"n_{kind}" for kind in KINDS), F.sha2("found", 256).alias("base_sha256"), "spans")
