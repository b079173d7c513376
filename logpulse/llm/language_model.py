"""How likely texts are under a model of word pairs learned from the corpus itself.

A word's probability mixes three estimates: how often it follows the word
before, how often it stands anywhere, and an equal share for every word, also
unknown ones.  How far each is trusted depends on how often the word before
was seen.  These weights are learned by expectation maximisation on training
texts that the counts leave out; then the counts take them in.

Counts of all pairs don't fit in one place.  Texts are handled in chunks.
Each chunk sends its distinct words and pairs, as hashes in order, to the
tasks that count a range of hashes, and gets their counts back in that order.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.llm.byte_pairs import Memo
from logpulse.llm.shared import Workspace, read_table

TOKENS_IN_CHUNK = 2_000_000
KEYS_IN_RANGE = 2_000_000
COUNTED, LEFT_OUT, SCORED = 0, 1, 2  # parts of the corpus: the last isn't learned from
STEPS = 60  # of a logarithm's unit, when probabilities are grouped to learn weights

_END, _START = (np.uint64(xxhash.xxh64_intdigest(name)) for name in (b" end", b" start"))  # no word holds a space
_MIX = np.uint64(0x9E3779B97F4A7C15)


def id_hash(doc_id: Column) -> Column:
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary"))


def held_out(doc_id: Column) -> Column:
    """Whether a document isn't learned from, to judge the model by: a fifth of the ids."""
    return id_hash(doc_id) % 5 == 1


def text_chunks(documents: DataFrame) -> DataFrame:
    """``chunk, part, ids, tokens, packed``: texts of one part together, as words with single spaces."""
    part = F.when(held_out(F.col("doc_id")), SCORED).when(F.floor(id_hash(F.col("doc_id")) / 5) % 8 == 0, LEFT_OUT).otherwise(COUNTED)

    def run(batches):
        pack = zstandard.ZstdCompressor(level=3).compress
        held = {part: ([], []) for part in (COUNTED, LEFT_OUT, SCORED)}
        tokens = dict.fromkeys(held, 0)

        def chunk(part):
            ids, texts = held[part]
            row = [pa.array([part], pa.int32()), pa.array([ids], pa.list_(pa.int64())), pa.array([tokens[part]], pa.int64()), pa.array([pack(b"\n".join(texts))], pa.binary())]
            held[part], tokens[part] = ([], []), 0
            return pa.RecordBatch.from_arrays(row, ["part", "ids", "tokens", "packed"])

        for batch in batches:
            for doc_id, text, part in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                words = (text or "").encode().lower().split()
                held[part][0].append(doc_id)
                held[part][1].append(b" ".join(words))
                tokens[part] += len(words) + 1
                if tokens[part] >= TOKENS_IN_CHUNK:
                    yield chunk(part)
        yield from (chunk(part) for part in held if held[part][0])

    rows = documents.select(F.col("doc_id").cast("long"), "text", part.cast("int").alias("part"))
    return rows.mapInArrow(run, "part int, ids array<long>, tokens long, packed binary").withColumn("chunk", F.monotonically_increasing_id())


class Tokens:
    """The words of a chunk's texts, each text with an end, and the distinct words and pairs by hash."""

    def __init__(self, packed: bytes, hashed: Memo):
        texts = [text.split() for text in zstandard.ZstdDecompressor().decompress(packed).split(b"\n")]
        self.ends = np.cumsum([len(words) + 1 for words in texts])
        words = np.fromiter(chain.from_iterable((*map(hashed.__getitem__, words), _END) for words in texts), np.uint64, self.ends[-1])
        before = np.concatenate(([_START], words[:-1]))
        before[self.ends[:-1]] = _START
        pairs = (before ^ (before >> np.uint64(29))) * _MIX + words
        pairs = (pairs ^ (pairs >> np.uint64(32))) * _MIX
        self.keys, self.place, self.times = zip(*(np.unique(x, return_inverse=True, return_counts=True) for x in (words, pairs)), strict=True)


def word_hashes() -> Memo:
    return Memo(xxhash.xxh64_intdigest, 300_000)


def chunk_keys(chunks: DataFrame, ranges: int) -> DataFrame:
    """The distinct words (``size`` 1) and pairs (2) of each chunk with their numbers, cut into ranges of hashes."""

    def run(batches):
        hashed = word_hashes()
        for batch in batches:
            for chunk, part, packed in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                tokens = Tokens(packed, hashed)
                for size, keys, times in zip((1, 2), tokens.keys, tokens.times, strict=True):
                    of = (keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
                    found, starts = np.unique(of, return_index=True)
                    ends = [*starts[1:], len(keys)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(found), chunk)), pa.array(np.full(len(found), part, np.int32)), pa.array(np.full(len(found), size, np.int32)), pa.array(found.astype(np.int64)),
                         *(pa.array([x[i:j].tobytes() for i, j in zip(starts, ends, strict=True)], pa.binary()) for x in (keys, times.astype(np.uint32)))],
                        ["chunk", "part", "size", "place", "keys", "times"])

    return chunks.select("chunk", "part", "packed").mapInArrow(run, "chunk long, part int, size int, place long, keys binary, times binary")


def count_range(rows: pa.Table) -> pa.Table:
    """How often training texts hold the keys of one range, for each chunk in its order."""
    part = rows["part"].to_numpy()
    keys = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows["keys"]]
    many = np.array([len(x) for x in keys])
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    times, of = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in rows["times"]]), np.repeat(part, many)
    counted = np.bincount(place, times * (of == COUNTED), len(distinct)).astype(np.uint32)
    learned = counted + np.bincount(place, times * (of == LEFT_OUT), len(distinct)).astype(np.uint32)
    ends = np.cumsum(many)
    first = np.arange(len(many)) == 0
    return pa.table({
        "chunk": rows["chunk"], "part": rows["part"], "size": rows["size"], "place": rows["place"],
        "learned": pa.array([learned[place[i:j]].tobytes() for i, j in zip(ends - many, ends)], pa.binary()),
        "counted": pa.array([counted[place[i:j]].tobytes() if p == LEFT_OUT else b"" for i, j, p in zip(ends - many, ends, part)], pa.binary()),
        "types_learned": pa.array(first * np.count_nonzero(learned)), "types_counted": pa.array(first * np.count_nonzero(counted)),
    })


COUNTS = "chunk long, part int, size int, place long, learned binary, counted binary, types_learned long, types_counted long"


def estimates(tokens: Tokens, counts: pa.Table, name: str, many: int) -> tuple[np.ndarray, ...]:
    """For each token: how often its word was seen and the word before, and its share after that word and anywhere."""
    counts = counts.sort_by([("size", "ascending"), ("place", "ascending")])
    of_words, of_pairs = (np.frombuffer(b"".join(counts.filter(pc.equal(counts["size"], size))[name].to_pylist()), np.uint32)[place] for size, place in zip((1, 2), tokens.place, strict=True))
    before = np.concatenate((of_words[-1:], of_words[:-1]))  # a text's start was seen as often as an end
    return of_words, before, of_pairs / np.maximum(before, 1), of_words / max(many, 1)


def bucket(seen: np.ndarray) -> np.ndarray:
    """Contexts by how often they were seen, in powers of two."""
    return np.ceil(np.log2(seen + 1.0)).astype(np.int64)


def grouped(share: np.ndarray) -> np.ndarray:
    return np.where(share > 0, np.rint(-STEPS / 10 * np.log(np.maximum(share, 1e-300))), -1).astype(np.int64)


def learn_weights(rows: list[tuple[int, int, int, int]], types: int, rounds: int = 80) -> np.ndarray:
    """For each bucket the weights of the three estimates that make ``bucket, after, anywhere, n`` likeliest.

    Each estimate counts as right once more than it was, so none is ruled out.
    """
    weights = np.full((65, 3), 1 / 3)
    table = np.array(rows, np.int64).reshape(-1, 4)
    for held in np.unique(table[:, 0]):
        _, after, anywhere, n = table[table[:, 0] == held].T
        share = np.stack([*(np.where(x < 0, 0.0, np.exp(-10 / STEPS * x)) for x in (after, anywhere)), np.full(len(n), 1 / (types + 1))])
        for _ in range(rounds):
            right = weights[held][:, None] * share
            right = (right / right.sum(axis=0)) @ n + 1
            weights[held] = right / right.sum()
    return weights


def score_texts(documents: DataFrame) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for each row of ``documents``.

    Tokens are words, with A to Z in lower case, and an end for each text; a
    null text is an empty one.  ``score`` is the logarithm to base 10 of the
    text's probability, ``base_score`` that under smoothed word counts alone.
    A fifth of the ids isn't learned from; a null id is.  Repeated rows are
    counted and scored each time; other columns are ignored.
    """
    spark, work = documents.sparkSession, Workspace(documents.sparkSession)
    chunks = work.keep(text_chunks(documents))
    tokens = {row["part"]: row["n"] for row in chunks.groupBy("part").agg(F.sum("tokens").alias("n")).collect()}
    ranges = 1 + 2 * sum(tokens.values()) // KEYS_IN_RANGE
    counts = work.keep(chunk_keys(chunks, ranges).groupBy("size", "place").applyInArrow(count_range, COUNTS))
    types = counts.where("size = 1").agg(*(F.coalesce(F.sum(x), F.lit(0)) for x in ("types_counted", "types_learned"))).first()
    counted = tokens.get(COUNTED, 0)
    learned = counted + tokens.get(LEFT_OUT, 0)

    def seen(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        _, before, after, anywhere = estimates(Tokens(chunk["packed"][0].as_py(), word_hashes()), answers, "counted", counted)
        keys = (bucket(before) << 40) + (grouped(after) + 1 << 20) + grouped(anywhere) + 1
        found, n = np.unique(keys, return_counts=True)
        return pa.table({"bucket": found >> 40, "after": (found >> 20 & 0xFFFFF) - 1, "anywhere": (found & 0xFFFFF) - 1, "n": n})

    together = lambda part, make, schema: chunks.where(part).groupBy("chunk").cogroup(counts.where(part).groupBy("chunk")).applyInArrow(make, schema)
    rows = together(F.col("part") == LEFT_OUT, seen, "bucket long, after long, anywhere long, n long").groupBy("bucket", "after", "anywhere").agg(F.sum("n").alias("n"))
    weights = spark.sparkContext.broadcast(learn_weights([tuple(row) for row in rows.collect()], types[0]))

    def score(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        held = Tokens(chunk["packed"][0].as_py(), word_hashes())
        words, before, after, anywhere = estimates(held, answers, "learned", learned)
        weight = weights.value[bucket(before)]
        likely = np.log10(weight[:, 0] * after + weight[:, 1] * anywhere + weight[:, 2] / (types[1] + 1))
        base = np.log10((words + 0.5) / (learned + 0.5 * (types[1] + 1)))
        starts = np.concatenate(([0], held.ends[:-1]))
        many = len(starts)
        return pa.table({
            "doc_id": chunk["ids"].combine_chunks().flatten(), "held_out": np.full(many, chunk["part"][0].as_py() == SCORED), "n_tokens": held.ends - starts, "n_known": np.add.reduceat((words > 0).astype(np.int64), starts),
            "train_tokens": np.full(many, learned), "base_score": np.add.reduceat(base, starts), "score": np.add.reduceat(likely, starts),
        })

    return together(F.lit(True), score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is under a model of the corpus."""
    return score_texts(read_table(spark, data_dir, "documents"))
