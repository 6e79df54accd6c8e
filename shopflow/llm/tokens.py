"""Token ids of whole texts, encoded word by word through a cache.

The vocabulary's splitting rule never joins characters across a blank or a
line break, so a text's ids are the ids of its blank-separated words one after
the other.  Words recur far more often than they are new, so each Python
worker encodes a word once and afterwards looks it up, once for all texts
encoded together.
"""

import os
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CACHED_WORDS = 1_000_000
CHUNK_CHARS = 2_000_000
#: Marks that the splitting rule always separates from a letter before them.
TAIL_MARKS = ".,;:!?*$%&#|"


class _Numbers(dict):
    """Word to its number; a new word gets the next number and is noted."""

    def __init__(self):
        super().__init__()
        self.new = []

    def __missing__(self, word):
        self[word] = number = len(self)
        self.new.append(word)
        return number


class _ByteLetters(dict):
    """Character code to the letters that stand for its bytes in the vocabulary."""

    def __missing__(self, code):
        from tokenizers.pre_tokenizers import ByteLevel

        [(letters, _)] = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(code))
        self[code] = letters
        return letters


class _Words(dict):
    """Word to its ids, as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer, self.model, self.letters = tokenizer, tokenizer.model, _ByteLetters()

    def __missing__(self, word):
        if word.isalpha():
            found = self._letters(word)
        else:
            stem = word.rstrip(TAIL_MARKS)
            # The lower case of a letter may end in a mark that joins those after it.
            if stem != word and stem and stem[-1].isalpha() and stem[-1].lower()[-1].isalpha():
                found = self[stem] + self[word[len(stem):]]
            else:
                found = self._any(word)
        self[word] = found
        return found

    def _letters(self, word):
        lower = word.lower()
        # Words of letters alone are one unit of the splitting rule, so only the
        # merges are left to do; letters that change length in lower case, Greek
        # ones and those with marks of their own take the whole way.
        if not lower.isascii():
            if len(lower) != len(word) or max(lower) >= "\u0370":
                return self._any(word)
            lower = lower.translate(self.letters)
        return array("I", [t.id for t in self.model.tokenize(lower)]).tobytes()

    def _any(self, word):
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()


class WordTokenizer:
    """Encodes texts with a ``tokenizers`` vocabulary file that ends words at blanks."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.words = _Words(self.tokenizer)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after the other, and the number of ids of each text."""
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        split = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.string()), "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        found = [self.words[word] for word in words.dictionary.to_numpy(zero_copy_only=False)]
        ids = np.frombuffer(b"".join(found), np.uint32)
        sizes = np.fromiter(map(len, found), np.int64, len(found)) >> 2
        words = words.indices.to_numpy()
        first, size = (np.cumsum(sizes) - sizes)[words], sizes[words]
        upto = np.concatenate([[0], np.cumsum(size)])
        flat = ids[np.repeat(first - upto[:-1], size) + np.arange(upto[-1])]
        bounds = upto[np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy(), dtype=np.int64)])]
        return flat, np.diff(bounds)


_loaded: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """The worker's one tokenizer for a vocabulary file, with its cache of words."""
    if path not in _loaded:
        _loaded[path] = WordTokenizer(path)
    return _loaded[path]


def chunks(texts, chars: int = CHUNK_CHARS):
    """Runs (first, last + 1) of a list of texts with about ``chars`` characters each."""
    first = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= chars:
            yield first, i + 1
            first, size = i + 1, 0
    if first < len(texts):
        yield first, len(texts)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
