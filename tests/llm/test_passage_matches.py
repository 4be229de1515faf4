"""Windows, items and longest matches of texts, without Spark."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from cifload.llm import decontamination
from cifload.llm.text_arrays import PUNCTUATION, hash_words


def matches(texts, items, window):
    words, bounds = hash_words(pa.array(items), PUNCTUATION)
    blobs = [(f"i{k}", words[a:b].tobytes()) for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if b > a]
    return decontamination._matches(decontamination.TestSuffixes(blobs, window), pa.array(texts))


def brute(text, items, window):
    """Hit places, items and the longest match's length and first place; a match holds a whole window."""
    w, hit, names, best = text.split(), set(), set(), (0, 0)
    for k, item in enumerate(items):
        v = item.split()
        n = min(window, len(v))
        for a in range(len(w)):
            for b in range(len(v) if n else 0):
                same = 0
                while a + same < len(w) and b + same < len(v) and w[a + same] == v[b + same]:
                    same += 1
                if same >= n:
                    hit |= set(range(a, a + same))
                    names.add(f"i{k}")
                    best = max(best, (same, -a))
    return hit, sorted(names), best


@pytest.mark.parametrize("pairs", [3, 10**6])
@pytest.mark.parametrize("seed", range(6))
def test_matches_equal_brute_force(monkeypatch, seed, pairs):
    monkeypatch.setattr(decontamination, "PAIRS", pairs)
    rng = np.random.default_rng(seed)
    make = lambda most, letters: " ".join(rng.choice(list("abcxyz")[:letters], rng.integers(0, most)))
    # Few different words, so that windows repeat in texts and items; "x" to "z" occur in texts alone.
    items = [make(15, 1 + k % 3) for k in range(8)]
    texts = [make(30, 1 + k % 6) for k in range(25)]
    for text, found in zip(texts, matches(texts, items, 4)):
        hit, names, (length, at) = brute(text, items, 4)
        spans = {i for s in found["spans"] for i in range(s["begin"], s["end"])}
        assert (found["n_words"], spans, sorted(found["items"])) == (len(text.split()), hit, names)
        assert (found["longest"] and (found["longest"]["length"], -found["longest"]["begin"])) == ((length, at) if hit else None)


def test_one_word_repeated_a_million_times_needs_little_memory():
    tracemalloc.start()
    found = matches(["no " * 1_000_000], ["no " * 1000, "other words"], 10)[0]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found["spans"] == [{"begin": 0, "end": 1_000_000}] and found["longest"] == {"length": 1000, "begin": 0, "item_id": "i0"}
    assert peak < 400 << 20
