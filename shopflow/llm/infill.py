"""Rearranges documents so that a model learns to fill in their middle.

A text is cut twice between words or marks.  Its parts then follow one another
as prefix, suffix, middle (``psm``) or suffix, prefix, middle (``spm``), each
after a mark of its own.

Cuts are given in code points, while texts are stored and sliced as UTF-8 bytes.
Nearly all characters take one byte, so an index lists the others alone: where
they are, and how many bytes they take beyond one.  Between two of them a byte's
place and a character's place differ by a constant.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.common import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: In percent: documents left as they are, and rearranged ones that begin with the suffix.
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20
SEED = 1
#: Texts handled at once.
CHUNK_BYTES = 8_000_000

REARRANGED = "doc_id {id}, n long, form string, prefix_chars long, middle_chars long, output string"


class ExceptionIndex:
    """Converts places in UTF-8 bytes to places in code points and back."""

    def __init__(self, data: np.ndarray):
        self.at = np.flatnonzero(data >= 0xC0)
        lead = data[self.at]
        excess = 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
        #: Bytes beyond one for each character, of all exceptions before the k-th.
        self.before = np.concatenate([[0], np.cumsum(excess)])
        self.char_at = self.at - self.before[:-1]

    def to_chars(self, places: np.ndarray) -> np.ndarray:
        """Code points before each byte place, which must be where a character begins or the end."""
        return places - self.before[np.searchsorted(self.at, places)]

    def to_bytes(self, places: np.ndarray) -> np.ndarray:
        """Bytes before each code point, or before the end."""
        return places + self.before[np.searchsorted(self.char_at, places)]


def unit_starts(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where units begin: runs of the letters A to Z in either case, and all other characters.

    ``data`` holds texts one after the other, which end at ``ends``.
    """
    letter = ((data | 0x20) >= 0x61) & ((data | 0x20) <= 0x7A) & (data < 0x80)
    goes_on = np.zeros(len(data), bool)
    goes_on[1:] = letter[1:] & letter[:-1]
    goes_on[ends[ends < len(data)]] = False
    return np.flatnonzero(~goes_on & ((data & 0xC0) != 0x80))


def _cuts(data: np.ndarray, bounds: np.ndarray, draws: np.ndarray, index: ExceptionIndex) -> tuple[np.ndarray, np.ndarray]:
    """The units of each text, and its two cuts in code points from the beginning of all texts."""
    starts = unit_starts(data, bounds[1:])
    first = np.searchsorted(starts, bounds)
    n = np.diff(first)
    cuts = np.sort(draws % (n[:, None] + 1), axis=1)
    places = np.append(starts, len(data))[first[:-1, None] + cuts]
    # A cut after the last unit is the text's end, not where the next text's first unit begins.
    places = np.where(cuts == n[:, None], bounds[1:, None], places)
    return n, index.to_chars(places)


def _rearrange(text: bytes, first: int, second: int, form: str) -> bytes:
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    parts = {PREFIX: prefix, SUFFIX: suffix, MIDDLE: middle}
    order = (PREFIX, SUFFIX, MIDDLE) if form == "psm" else (SUFFIX, PREFIX, MIDDLE)
    return b"".join(mark.encode() + parts[mark] for mark in order)


def _texts_at_once(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs (first, last + 1) of texts with about ``CHUNK_BYTES`` bytes; a longer text is one of its own."""
    part = np.cumsum(sizes) // CHUNK_BYTES
    cuts = np.flatnonzero(np.diff(part)) + 1
    yield from zip([0, *cuts.tolist()], [*cuts.tolist(), len(sizes)], strict=True)


def fill_in_middle(docs: DataFrame, seed: int = SEED, plain_percent: int = PLAIN_PERCENT,
                   suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """One row per document: ``doc_id``, ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``n`` counts the text's units, which cuts never part.  The hash of the seed
    and the document's id decides cuts and form, so a document is rearranged
    alike in every run and repeated rows are too; rows without an id share the
    hash of none.  ``form`` is ``psm``, ``spm`` or ``plain``; plain documents
    are returned as they are, and their cuts are null.  Empty and null texts
    are plain and give an empty output, as are texts that hold one of the marks.
    Texts may be of any length; no rows give no rows; further columns are ignored.
    """
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    rows = docs.select("doc_id", text.alias("text"), F.unhex(F.sha2(name, 256)).alias("draws"))
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            draws = np.frombuffer(b"".join(batch.column("draws").to_pylist()), ">u4").reshape(len(texts), -1).astype(np.int64)
            for i, j in _texts_at_once(np.array([len(t) for t in texts], np.int64)) if texts else ():
                own, drawn = texts[i:j], draws[i:j]
                bounds = np.concatenate([[0], np.cumsum([len(t) for t in own])]).astype(np.int64)
                data = np.frombuffer(b"".join(own), np.uint8)
                index = ExceptionIndex(data)
                n, cuts = _cuts(data, bounds, drawn[:, :2], index)
                chars = cuts - index.to_chars(bounds[:-1])[:, None]
                at = index.to_bytes(cuts) - bounds[:-1, None]
                forms = np.where(drawn[:, 3] % 100 < suffix_first_percent, "spm", "psm")
                plain = drawn[:, 2] % 100 >= 100 - plain_percent
                plain |= np.array([not t or any(m in t for m in marks) for t in own])
                output = [t if p else _rearrange(t, a, b, f)
                          for t, p, (a, b), f in zip(own, plain.tolist(), at.tolist(), forms.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(i, j - i), pa.array(n), pa.array(np.where(plain, "plain", forms)),
                     pa.array(chars[:, 0], mask=plain), pa.array(chars[:, 1] - chars[:, 0], mask=plain),
                     pa.array(output, pa.binary()).cast(pa.string())],
                    names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return rows.mapInArrow(rearrange, REARRANGED.format(id=rows.schema["doc_id"].dataType.simpleString()))


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    parts = F.split(output, "<[PSM]>", -1)
    prefix = F.when(form == "psm", parts[1]).otherwise(parts[2])
    suffix = F.when(form == "psm", parts[2]).otherwise(parts[1])
    return F.when(form == "plain", output).otherwise(F.concat(prefix, parts[3], suffix))


def rearranged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rearranges all documents, rebuilds their texts, and reports checksums of both."""
    found = fill_in_middle(read_table(spark, tables_dir, "documents"))
    text = restored(F.col("output"), F.col("form"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"), F.sha2(text, 256).alias("restored_sha256"))
