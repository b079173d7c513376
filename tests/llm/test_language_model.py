"""The model of word pairs against plain counting, on texts made up for the test."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from logpulse.llm import language_model


def words_of(text):
    return [*(text or "").encode().lower().split(), None]


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(4)
    after = {i: pick.sample(range(80), 3) for i in range(80)}

    def text(n):
        found = [pick.randrange(80)]
        while len(found) < n:
            found.append(pick.choice(after[found[-1]]) if pick.random() < 0.8 else min(79, int(pick.expovariate(0.05))))
        return pick.choice([" ", "\n", "\t "]).join(f"Wörd{i}" for i in found)

    made = [text(pick.randint(1, 60)) for _ in range(600)]
    return [*made, "", "\x1c x", made[0], None]


@pytest.mark.parametrize("parts, in_range", [(4, 2_000_000), (40, 300)])
def test_scores_equal_plain_counts(spark, monkeypatch, texts, parts, in_range):
    monkeypatch.setattr(language_model, "KEYS_IN_RANGE", in_range)
    fixed = np.tile([0.6, 0.3, 0.1], (65, 1)) - np.arange(65)[:, None] * [0.001, 0, -0.001]
    monkeypatch.setattr(language_model, "learn_weights", lambda *_: fixed)
    rows = [(i, text, 1) for i, text in enumerate(texts)] + [(None, "new words", 1), (5, texts[5], 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int").repartition(parts)

    out = lambda doc_id: zlib.crc32(str("" if doc_id is None else doc_id).encode()) % 5 == 1
    learned = [words_of(text) for doc_id, text, _ in rows if not out(doc_id)]
    counts, pairs = Counter(w for held in learned for w in held), Counter(p for held in learned for p in zip(["start", *held], held))
    many, types = counts.total(), len(counts)
    expected = []
    for doc_id, text, _ in rows:
        held, base, score = words_of(text), 0.0, 0.0
        for before, word in zip(["start", *held], held):
            seen = counts[None if before == "start" else before]
            weight = fixed[math.ceil(math.log2(seen + 1))]
            base += math.log10((counts[word] + 0.5) / (many + 0.5 * (types + 1)))
            score += math.log10(weight[0] * pairs[before, word] / max(1, seen) + weight[1] * counts[word] / many + weight[2] / (types + 1))
        expected.append((-1 if doc_id is None else doc_id, out(doc_id), len(held), sum(counts[w] > 0 for w in held), many, pytest.approx(base), pytest.approx(score)))
    got = [(-1 if row[0] is None else row[0], *row[1:]) for row in language_model.score_texts(documents).collect()]
    assert sorted(got) == sorted(expected, key=lambda x: x[:5])


def test_learned_weights_suit_texts_held_out(spark, texts):
    rows = language_model.score_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).where("held_out").collect()
    assert sum(row.score for row in rows) > 0.8 * sum(row.base_score for row in rows)


def test_weights_find_a_known_mixture():
    pick, types = np.random.default_rng(2), 999
    after, anywhere = pick.dirichlet(np.full(1000, 0.01), 50), np.append(pick.dirichlet(np.full(900, 1)), np.zeros(100))
    found = Counter()
    for _ in range(40_000):
        context = pick.integers(50)
        source = pick.choice(3, p=[0.5, 0.3, 0.2])
        word = pick.choice(1000, p=[after[context], anywhere, np.full(1000, 0.001)][source])
        found[tuple(int(language_model.grouped(np.array([p]))[0]) for p in (after[context][word], anywhere[word]))] += 1
    weights = language_model.learn_weights([(3, *key, n) for key, n in found.items()], types)
    assert np.allclose(weights[3], [0.5, 0.3, 0.2], atol=0.03) and np.allclose(weights[4], 1 / 3)


def test_no_documents(spark):
    assert language_model.score_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0
