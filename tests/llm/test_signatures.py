import tracemalloc
"""Signatures of shingle sets: sets that link share one, unrelated sets don't."""

import numpy as np
import pytest

from logpulse.llm import similar_texts


def made(pick, size):
    return np.unique(pick.integers(0, 2**63, size, dtype=np.uint64))


@pytest.mark.parametrize("percent", [80, 85])
def test_sets_that_link_share_a_signature(percent):
    pick, links = np.random.default_rng(7), 0
    for _ in range(4000):
        one = made(pick, int(2 ** pick.uniform(1, 9)))
        kept = pick.permutation(one)[int(pick.integers(0, len(one) // 4 + 1)) :]
        other = np.unique(np.concatenate([kept, made(pick, int(pick.integers(0, len(one) // 4 + 1)))]))
        if not np.array_equal(one, other) and 100 * len(kept) >= percent * (len(one) + len(other) - len(kept)):
            links += 1
            assert len(np.intersect1d(similar_texts.signatures(one, percent), similar_texts.signatures(other, percent)))
    assert links > 500


@pytest.mark.parametrize("percent", [80, 85])
@pytest.mark.parametrize("size", [5, 8, 12, 20, 40, 300])
def test_unrelated_sets_share_none(percent, size):
    pick = np.random.default_rng(1)
    found = np.concatenate([similar_texts.signatures(made(pick, size), percent) for _ in range(2000 if size < 100 else 300)])
    assert len(np.unique(found)) == len(found)


def test_hashing_keeps_no_words():
    hashes = similar_texts.shingle_hasher(5)
    hashes("one two three four five six")
    tracemalloc.start()
    for i in range(100):
        hashes(" ".join(f"word{i}x{n}" for n in range(1000)))
    held, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert held < 1_000_000


def test_signatures_take_48_bits():
    found = similar_texts.signatures(np.arange(1, 400, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    assert len(found) > 10 and found.max() < 2**48
