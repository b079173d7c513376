"""Texts ranked by the words they share with a query, exactly, without an inverted index.

Each text is written into a Bloom signature: bits for its words, and for words
that it repeats at least so many times.  The signatures of a block of texts
are stored bit by bit, so one row of the block tells for one bit which texts
have it.  The rows of a word's bits together name every text that holds it,
and a few others.  Summing the most that each word can add gives no text less
than its score.  The texts that look best are scored first; then all others
that could still reach the last place are.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logpulse.llm.byte_pairs import Memo
from logpulse.llm.shared import Workspace, flat_map_with, read_table

BEST = 20
LEVELS = (1, 2, 3, 5, 9, 17)  # a text has a key for each of these that a word's count reaches
HASHES = 4
BITS_FOR_KEY = 8
MOST_IN_BLOCK = 512
CELLS_IN_BLOCK = 1 << 22
QUERIES_AT_ONCE = 256
NAMED_TEXTS = 1 << 17  # at most so many texts to score are named to every task, more are joined

# Letters and digits, with capitals made small; any other ASCII character ends a word.
_FOLD = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()
_MIX = np.uint64(0x9E3779B97F4A7C15)


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_FOLD).split()


def bits(hashes: np.ndarray, size: int) -> np.ndarray:
    """The places of each key in a signature of ``size`` bits, one row for each hash."""
    found = []
    for _ in range(HASHES):
        hashes = (hashes ^ (hashes >> np.uint64(31))) * _MIX
        found.append((hashes >> np.uint64(20)) % np.uint64(size))
    return np.array(found).astype(np.int64)


def keys(term: bytes) -> list[int]:
    """A hash for each number of times that a text may hold the word."""
    return [xxhash.xxh64_intdigest(term, seed=level) for level in LEVELS]


INDEX = "size long, texts array<long>, lengths array<long>, slices binary"


def signature_index(documents: DataFrame) -> DataFrame:
    """Blocks of ``documents`` (``key, text``) as bit-sliced signatures; texts without words are left out.

    Texts with about as many keys share a block, so each signature is as long
    as its texts need.
    """

    def run(batches):
        hashed = Memo(keys, 200_000)
        open_blocks: dict[int, list] = {}

        def block(size, held):
            names, lengths, found = zip(*held, strict=True)
            text = np.repeat(np.arange(len(held)), [len(x) for x in found])
            cells = np.zeros((size, len(held)), bool)
            for place in bits(np.concatenate(found), size):
                cells[place, text] = True
            return pa.RecordBatch.from_pylist([{"size": size, "texts": names, "lengths": lengths, "slices": np.packbits(cells, axis=1).tobytes()}], schema)

        for batch in batches:
            for key, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if not (held := terms(text)):
                    continue
                found = [x for term, n in Counter(held).items() for x in (hashed[term][:1] if n == 1 else hashed[term][: sum(n >= level for level in LEVELS)])]
                size = BITS_FOR_KEY << (len(found) - 1).bit_length()
                block_held = open_blocks.setdefault(size, [])
                block_held.append((key, len(held), np.array(found, np.uint64)))
                if len(block_held) >= min(MOST_IN_BLOCK, max(8, CELLS_IN_BLOCK // size)):
                    yield block(size, open_blocks.pop(size))
        for size, held in open_blocks.items():
            yield block(size, held)

    schema = pa.schema([("size", pa.int64()), ("texts", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("slices", pa.binary())])
    return documents.select("key", "text").mapInArrow(run, INDEX)


class Queries(NamedTuple):
    """Queries with the weights that their words have among all texts."""

    names: list[int]
    words: list[dict[int, int]]  # of each query: places in ``known`` and how often it holds them
    known: dict[bytes, int]
    weights: np.ndarray
    many: int  # texts with words
    total: int  # words in all of them

    def norm(self, length):
        return 75 + 25 * length * self.many // self.total


def weighted(documents: DataFrame, rows: list[tuple]) -> Queries:
    """Queries from ``name, text`` rows; one pass over all texts counts those that hold each word."""
    known: dict[bytes, int] = {}
    words = [{known.setdefault(term, len(known)): n for term, n in Counter(terms(text)).items()} for _, text in rows]
    shared = documents.sparkSession.sparkContext.broadcast(known)

    def count(batches):
        wanted, found = shared.value, Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                if held := terms(text):
                    found.update(map(wanted.__getitem__, wanted.keys() & set(held)))
                    found[-1] += 1
                    found[-2] += len(held)
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.int64())], ["term", "n"])

    totals = {row["term"]: row["n"] for row in documents.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    many = totals.get(-1, 0)
    weights = [math.floor(1000 * math.log((2 * many + 2) / (2 * totals.get(i, 0) + 1))) for i in range(len(known))]
    return Queries([name for name, _ in rows], words, known, np.array(weights, np.int64), many, totals.get(-2, 0))


def share(times, norm):
    """How much of a word's weight a text gets for holding it so many times."""
    return 1_000_000_000 * times // (1000 * times + 12 * norm)


def block_bounds(queries: Queries, hashes: np.ndarray, size: int, lengths: np.ndarray, slices: bytes) -> np.ndarray:
    """For each query and text of a block, a number that its score doesn't exceed."""
    rows = np.frombuffer(slices, np.uint8).reshape(size, -1)
    level, held = np.zeros((len(hashes), len(lengths)), np.int8), None
    for column in hashes.T:
        here = np.bitwise_and.reduce(rows[bits(column, size)])
        held = here if held is None else held & here  # who holds a word often also holds it less often
        level += np.unpackbits(held, axis=1, count=len(lengths)).view(np.int8)
    norm = queries.norm(lengths)
    most = np.stack([np.zeros_like(norm), *(share(after - 1, norm) for after in LEVELS[1:]), np.full_like(norm, 1_000_000)])
    adds = most[level, np.arange(len(lengths))] * queries.weights[:, None]
    return np.stack([np.fromiter(words.values(), np.int64) @ adds[list(words)] for words in queries.words])


def bounded(index: DataFrame, queries: Queries, least: np.ndarray | None, best: int) -> DataFrame:
    """``key, query, bound``: texts whose bound is above 0 and reaches the query's ``least``, or each task's ``best``."""
    shared = index.sparkSession.sparkContext.broadcast((queries, least))

    def run(batches):
        queries, least = shared.value
        hashes = np.array([keys(term) for term in queries.known], np.uint64)
        top = np.zeros((2, len(queries.words), 0), np.int64)

        def rows(query, key, bound):
            return pa.RecordBatch.from_arrays([pa.array(key), pa.array(query), pa.array(bound)], ["key", "query", "bound"])

        for batch in batches:
            for size, texts, lengths, slices in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                bound, texts = block_bounds(queries, hashes, size, np.array(lengths), slices), np.array(texts)
                if least is not None:
                    query, text = np.nonzero((bound >= least[:, None]) & (bound > 0))
                    yield rows(query, texts[text], bound[query, text])
                    continue
                top = np.concatenate([top, np.stack([bound, np.broadcast_to(texts, bound.shape)])], axis=2)
                if top.shape[2] > best:
                    top = np.take_along_axis(top, np.argpartition(-top[:1], best - 1, axis=2)[:, :, :best], axis=2)
        query, place = np.nonzero(top[0])
        yield rows(query, top[1][query, place], top[0][query, place])

    return index.mapInArrow(run, "key long, query long, bound long")


def scored(documents: DataFrame, wanted: DataFrame, queries: Queries) -> DataFrame:
    """``query, doc_id, score`` of the ``wanted`` pairs of ``key, query``, from whole texts."""
    shared = documents.sparkSession.sparkContext.broadcast(queries)
    by_text = wanted.groupBy("key").agg(F.collect_list("query").alias("queries"))
    few = by_text.limit(NAMED_TEXTS + 1).count() <= NAMED_TEXTS
    rows = documents.join(F.broadcast(by_text) if few else by_text, "key").select("doc_id", "text", "queries")

    def make():
        queries = shared.value

        def score(doc_id, text, wanted):
            held = terms(text)
            found, norm = Counter(held), queries.norm(len(held))
            add = {i: int(queries.weights[i]) * share(found[term], norm) for term in queries.known.keys() & found.keys() for i in [queries.known[term]]}
            for query in wanted:
                if total := sum(n * add.get(i, 0) for i, n in queries.words[query].items()):
                    yield query, doc_id, total

        return score

    return flat_map_with(rows, make, "query long, doc_id long, score long")


def ranked(scores: DataFrame, best: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return scores.withColumn("rank", place).where(F.col("rank") <= best)


def search_texts(documents: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """``item_id, rank, doc_id, score``: for each of ``queries`` (``item_id, text``) the ``best`` documents by shared words.

    Rarer words weigh more, repeated ones a little more, and long texts get
    less for each.  Equal scores rank by ascending ``doc_id``, null last.
    Texts without words, or null, match nothing.  A document row that is
    repeated takes a rank for each time; a repeated query counts once.  Other
    columns are ignored.  Queries are handled in blocks, each against all documents.
    """
    work = Workspace(documents.sparkSession)
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("key", F.xxhash64("doc_id", "text"))
    index = work.keep(signature_index(documents))
    rows = queries.select(F.col("item_id").cast("long"), "text").where("text is not null").distinct().orderBy("item_id", "text").toLocalIterator()
    found = documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in in_blocks((tuple(row) for row in rows if terms(row["text"])), QUERIES_AT_ONCE):
        asked = weighted(documents, block)
        if not asked.many:
            break
        # The texts that look best give a score that the others must reach.
        looks = Window.partitionBy("query").orderBy(F.desc("bound"))
        likely = bounded(index, asked, None, best).withColumn("place", F.row_number().over(looks)).where(F.col("place") <= best)
        last = ranked(scored(documents, likely, asked), best).where(F.col("rank") == best).select("query", "score").collect()
        least = np.zeros(len(block), np.int64)
        for row in last:
            least[row["query"]] = row["score"]
        names = documents.sparkSession.createDataFrame(list(enumerate(asked.names)), "query long, item_id long")
        candidates = work.keep(bounded(index, asked, least, best).select("key", "query").distinct())
        result = ranked(scored(documents, candidates, asked), best).join(F.broadcast(names), "query")
        found = found.union(result.select("item_id", F.col("rank").cast("int"), "doc_id", "score"))
    return found


def in_blocks(rows: Iterator, most: int) -> Iterator[list]:
    while block := list(islice(rows, most)):
        yield block


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that share most with each benchmark item, where its text may have leaked."""
    return search_texts(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
