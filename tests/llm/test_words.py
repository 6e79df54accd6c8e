"""Hashes of words, found for whole texts at once, against one word at a time."""

import random
from zlib import crc32

from shopflow.llm.words import word_hashes


def plain(text):
    words = ["".join(filter(str.isalnum, word.lower())) for word in text.split()]
    return [max(1, crc32(word.encode())) for word in words if word]


def test_hashes_of_odd_words_against_one_at_a_time():
    draw = random.Random(1)
    # Made up for the test: random characters, lone surrogates and very long words.
    texts = ["", " ", "a", "A-b_c ...", "ΑΣ. Σ ΑΣ' x", "İi ẞß \ud800x \x1c y\x00z", f"{'x' * 64} {'x' * 65} {'é' * 40}", "漢字\xa0½²…"]
    texts += ["".join(chr(draw.choice([draw.randrange(0x250), draw.randrange(0x110000), 32])) for _ in range(50)) for _ in range(300)]
    for part in (texts, texts[:4], texts[:2], []):
        words, bounds = word_hashes(part)
        assert [words[a:b].tolist() for a, b in zip(bounds, bounds[1:], strict=False)] == [plain(t) for t in part]
