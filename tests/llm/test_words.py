"""Numbers of words, taken from whole texts at once."""

from __future__ import annotations

import random
import tracemalloc

from tidemark.llm.words import word_numbers


def test_equal_words_and_only_those_share_a_number():
    # Bytes made up for the test: all kinds of white space, zeros, words of up to some hundred bytes.
    rng = random.Random(1)
    texts = [b"", b" \t\n", b"a", b"a\0 a\0\0 a", b"x" * 64 + b" " + b"x" * 65]
    texts += [bytes(rng.choices(b"ab\0\x1c\x85\xff \t\n\v\f\r", [9, 9, 1, 1, 1, 1, *[rng.random()] * 6], k=400)) for _ in range(500)]
    seen = {}
    for text in texts:
        words, numbers = text.split(), word_numbers(text).tolist()
        assert len(words) == len(numbers)
        for word, number in zip(words, numbers):
            assert seen.setdefault(word, number) == number
    assert len(set(seen.values())) == len(seen)


def test_numbering_keeps_no_words():
    tracemalloc.start()
    for start in range(0, 100_000, 1000):
        word_numbers(" ".join(map(str, range(start, start + 1000))).encode())
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 1e6
