"""Numbers for the words of whole texts, looked up rather than computed again."""

from functools import cache
from zlib import crc32

import numpy as np

from shopflow.llm.tokens import _Numbers, chunks

KNOWN_WORDS = 500_000
SHINGLE_WORDS = 5
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


class WordTable:
    """Gives each blank-separated word a row of values, computed once by ``describe``."""

    def __init__(self, describe, dtype):
        self.describe, self.dtype = describe, dtype
        self._forget()

    def _forget(self):
        self.numbers, self.known = _Numbers(), np.zeros(0, self.dtype)

    def described(self, words: list[str]) -> np.ndarray:
        return np.array([self.describe(w) for w in words], self.dtype)

    def values(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The values of all words of all texts, and the number of words of each text."""
        if len(self.numbers) > KNOWN_WORDS:
            self._forget()
        number, found, counts = self.numbers.__getitem__, [], []
        for text in texts:
            words = np.fromiter(map(number, text.split()), np.int64)
            found.append(words)
            counts.append(len(words))
        if self.numbers.new:
            self.known = np.concatenate([self.known, self.described(self.numbers.new)])
            self.numbers.new = []
        return self.known[np.concatenate(found)] if found else self.known[:0], np.array(counts, np.int64)


def in_parts(texts: list[str]):
    for i, j in chunks(texts):
        yield i, j, texts[i:j]


#: Longer words, in bytes, are hashed one by one.
LONG_WORD = 64
#: What stands for a blank and for a text's end among letters.
BLANK, END = 32, 10


@cache
def _char_kinds(codes: int) -> np.ndarray:
    """By character code: 1 for letters and digits, 2 for blanks, 0 for marks."""
    return np.array([2 if c.isspace() else c.isalnum() for c in map(chr, range(codes))], np.uint8)


@cache
def _byte_checksums() -> tuple[np.ndarray, np.ndarray]:
    """What a byte with n more after it adds to a CRC-32, at place 256 n + byte, and the CRC-32 of n zero bytes."""
    zeros = np.array([crc32(bytes(n)) for n in range(LONG_WORD + 1)], np.uint32)
    shift = np.array([crc32(bytes([b])) for b in range(256)], np.uint32) ^ zeros[1]
    places = [shift]
    for _ in range(LONG_WORD - 1):
        places.append(shift[places[-1] & 255] ^ places[-1] >> np.uint32(8))
    return np.concatenate(places), zeros


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The CRC-32 (1 if it is 0) of each blank-separated word in lower case without marks, and where each text's words begin, with the end of the last.

    Bare marks are no words.  A CRC-32 is the exclusive or of what its bytes
    add by their places, so numpy finds those of all words at once.
    """
    lower = [text.lower() for text in texts]
    joined = " ".join([*lower, ""])
    if joined.isascii():
        codes, kinds = np.frombuffer(joined.encode(), np.uint8), _char_kinds(128)
    else:
        codes, kinds = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32), _char_kinds(0x110000)
    kind = kinds[codes]
    codes = np.where(kind == 2, codes.dtype.type(BLANK), codes)
    codes[np.cumsum([len(text) + 1 for text in lower], dtype=np.int64) - 1] = END
    codes = codes[kind > 0]
    if codes.itemsize > 1:
        codes = np.frombuffer(codes.tobytes().decode("utf-32-le").encode(), np.uint8)
    gaps = np.flatnonzero(codes <= BLANK)
    size = np.diff(gaps, prepend=-1) - 1
    filled = size > 0
    bounds = np.concatenate([[0], np.cumsum(filled)[codes[gaps] == END]])
    size, letters = size[filled], codes[codes > BLANK]
    if not len(size):
        return np.zeros(0, np.uint32), bounds
    ends, (places, zeros) = np.cumsum(size), _byte_checksums()
    after = np.minimum(np.repeat(ends - 1, size) - np.arange(len(letters)), LONG_WORD - 1)
    found = np.bitwise_xor.reduceat(places[after << 8 | letters], ends - size) ^ zeros[np.minimum(size, LONG_WORD)]
    for k in np.flatnonzero(size > LONG_WORD).tolist():
        found[k] = crc32(letters[ends[k] - size[k] : ends[k]].tobytes())
    return np.maximum(found, np.uint32(1)), bounds


class Shingler:
    """Hashes the runs of ``SHINGLE_WORDS`` neighbouring words of whole texts."""

    def words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words but bare marks, and where each text's begin, with the end of the last."""
        return word_hashes(texts)

    def shingles(self, texts: list[str]) -> list[np.ndarray]:
        """The hashes of each text's shingles, in order; fewer words make one shingle, none make none."""
        words, bounds = self.words(texts)
        hashes = shingle_hashes(words)
        found = []
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            if 0 < end - start < SHINGLE_WORDS:
                found.append(shingle_hashes(words[start:end])[:1])
            else:
                found.append(hashes[start : max(start, end - SHINGLE_WORDS + 1)])
        return found


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    """For each word the hash of the shingle that begins there; past the end there are no words."""
    found = np.zeros(len(words), np.uint64)
    for k in range(min(SHINGLE_WORDS, len(words))):
        found[: len(words) - k] += words[k:] * _FACTORS[k]
    found ^= found >> np.uint64(29)
    found *= np.uint64(0xBF58476D1CE4E5B9)
    return (found >> np.uint64(32)).astype(np.uint32)
