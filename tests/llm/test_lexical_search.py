"""Ranked search against scoring every text, on texts made up for the test."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from logpulse.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(documents, queries, best):
    held = [(doc_id, Counter(words_of(text))) for doc_id, text in documents]
    many, total = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(term for _, c in held for term in c)
    for item_id, text in queries:
        found = []
        for doc_id, c in held:
            if not c:
                continue
            m = 100 - 25 + (25 * c.total() * many) // total
            score = sum(math.floor(1000 * math.log((2 * many + 2) / (2 * df[t] + 1))) * ((1_000_000_000 * c[t]) // (1000 * c[t] + 12 * m)) for t in words_of(text))
            if score > 0:
                found.append((-score, doc_id))
        yield from ((item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(found)[:best], 1))


@pytest.mark.parametrize("best, at_once", [(5, 256), (20, 7)])
def test_ranks_equal_scoring_every_text(spark, monkeypatch, best, at_once):
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", at_once)
    pick = random.Random(3)
    vocabulary = [f"{a}{b}" for a in ("Ka", "lo", "é", "中", "x9") for b in map(str, range(60))]
    odds = [1 / (i + 1) for i in range(len(vocabulary))]
    make = lambda n: pick.choice([" ", "-", "_", "\n"]).join(pick.choices(vocabulary, odds, k=n))
    texts = [(i, make(int(2 ** pick.uniform(0, 9)))) for i in range(700)]
    texts += [(1000 + i, texts[i % 5][1]) for i in range(30)] + [(2000, ""), (2001, "!? ."), (2002, "ka0 " * 5000)]
    queries = [(i, make(pick.randint(1, 30))) for i in range(20)] + [(50, "nowhere at all"), (51, ""), (52, texts[3][1])]
    documents = spark.createDataFrame([(i, text, 0) for i, text in [*texts, (3000, None)]], "doc_id long, text string, score int").repartition(5)
    asked = spark.createDataFrame([*queries, queries[0], (99, None)], "item_id long, text string")
    got = sorted(tuple(row) for row in lexical_search.search_texts(documents, asked, best).collect())
    assert got == sorted(plain(texts, queries, best))


def test_repeated_rows_and_ids_that_are_null(spark):
    documents = spark.createDataFrame([(1, "red fox"), (1, "red fox"), (None, "red fox"), (2, "blue")], "doc_id long, text string")
    asked = spark.createDataFrame([(7, "fox")], "item_id long, text string")
    assert [(row.rank, row.doc_id) for row in lexical_search.search_texts(documents, asked).orderBy("rank").collect()] == [(1, 1), (2, 1), (3, None)]


def test_no_documents_and_no_queries(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "red fox")], "doc_id long, text string")
    assert lexical_search.search_texts(none, some.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert lexical_search.search_texts(some, none.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_bounds_are_close(spark):
    """Signatures name every text that holds a word, and few others."""
    pick = np.random.default_rng(1)
    texts = [" ".join(f"w{n}" for n in pick.integers(0, 5000, 200)) for _ in range(512)]
    block = lexical_search.signature_index(spark.createDataFrame(list(enumerate(texts)), "key long, text string").coalesce(1)).collect()
    words = [f"w{n}".encode() for n in range(200)]
    queries = lexical_search.Queries([0], [{i: 1} for i in range(len(words))], {w: i for i, w in enumerate(words)}, np.ones(len(words), np.int64), len(texts), 200 * len(texts))
    hashes = np.array([lexical_search.keys(w) for w in words], np.uint64)
    named = there = 0
    for row in block:
        bound = lexical_search.block_bounds(queries, hashes, row["size"], np.array(row["lengths"]), row["slices"]) > 0
        real = np.array([[w in set(texts[key].encode().split()) for key in row["texts"]] for w in words])
        assert (bound | ~real).all()
        named, there = named + bound.sum(), there + real.sum()
    assert named - there < 0.03 * len(texts) * len(words)
