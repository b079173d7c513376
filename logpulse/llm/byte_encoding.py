"""Byte-level BPE ids of whole texts, and the bytes that ids stand for.

The distinct pre-tokens of the corpus are counted, and Spark's higher-order
functions merge the frequent ones: a fold over the byte array of each word
joins the neighbours of lowest rank, looked up in a literal rank map.  The
result is a dictionary of bounded size, which goes to every task and gives
most of a text's ids.  Words beyond it, and very long ones, are merged where
they occur.  Decoding concatenates the ids' bytes.
"""

from __future__ import annotations

import hashlib
import json
import zlib
from collections import Counter
from functools import cached_property, lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.llm import byte_pairs
from logpulse.llm.shared import Workspace, map_rows_with, read_table, tokenizer_file

DICTIONARY_WORDS = 131_072
LONGEST_WORD = 32
RANK_BUCKETS = 8192


def piece_counts(documents: DataFrame, text: str = "text", held: int = 100_000) -> DataFrame:
    """``piece, n``: how often each pre-token occurs in all texts."""

    def count(batches):
        import pyarrow as pa

        seen: Counter = Counter()

        def flush():
            found: Counter = Counter()
            for unit, n in seen.items():
                for piece in byte_pairs.pieces(unit):
                    if len(piece) <= LONGEST_WORD:
                        found[piece] += n
            seen.clear()
            return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["piece", "n"])

        for batch in batches:
            for value in batch.column(0).to_pylist():
                first, *rest = byte_pairs.units(value or "")
                seen[first] += 1
                seen.update(" " + unit for unit in rest)
                if len(seen) > held:
                    yield flush()
        yield flush()

    return documents.select(text).mapInArrow(count, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))


def frequent(counts: DataFrame, most: int) -> DataFrame:
    """The pieces at or above the lowest count that at most ``most`` pieces reach."""
    sizes = counts.groupBy("n").agg(F.count("*").alias("pieces")).orderBy(F.desc("n")).toLocalIterator()
    least, total = None, 0
    for row in sizes:
        total += row["pieces"]
        if total > most:
            break
        least = row["n"]
    return counts.where(F.col("n") >= least) if least is not None else counts.limit(0)


def bound(value: Column, body) -> Column:
    """``body`` of ``value``, which is computed once."""
    return F.transform(F.array(value), body)[0]


def rank_lookup(ranks: dict[bytes, int]):
    """The rank of a byte string, held as one character for each byte, or null.

    The literal map is split into buckets by checksum, as a lookup reads a
    map's entries one by one.
    """
    buckets: list[dict[str, int]] = [{} for _ in range(RANK_BUCKETS)]
    for token, rank in ranks.items():
        held = token.decode("latin-1")
        buckets[zlib.crc32(held.encode()) % RANK_BUCKETS][held] = rank
    table = F.from_json(F.lit(json.dumps(buckets)), "array<map<string,int>>")
    return lambda token: F.try_element_at(F.get(table, F.crc32(token.cast("binary")) % RANK_BUCKETS), token)


def merge_ids(word: Column, ranks: dict[bytes, int]) -> Column:
    """The ids of ``word`` as an array, by merging the lowest-ranked neighbours until none is left."""
    rank = rank_lookup(ranks)

    def merged(parts: Column) -> Column:
        joined = F.zip_with(F.slice(parts, 1, F.size(parts) - 1), F.slice(parts, 2, F.size(parts)), lambda left, right: F.concat(left, right))

        def at_lowest(ranked: Column) -> Column:
            at = F.array_position(ranked, F.array_min(ranked)).cast("int")
            return bound(at, lambda i: F.when(i.isNull(), parts).otherwise(F.concat(
                F.slice(parts, F.lit(1), i - 1), F.array(F.concat(parts[i - 1], parts[i])), F.slice(parts, i + 2, F.size(parts)))))

        return F.when(F.size(parts) < 2, parts).otherwise(bound(F.transform(joined, rank), at_lowest))

    held = F.decode(F.encode(word, "UTF-8"), "ISO-8859-1")
    letters = F.transform(F.sequence(F.lit(1), F.length(held)), lambda i: F.substr(held, i, F.lit(1)))
    return F.transform(F.aggregate(letters, letters, lambda parts, _: merged(parts)), rank)


def word_dictionary(documents: DataFrame, ranks: dict[bytes, int], most: int = DICTIONARY_WORDS) -> dict[str, str]:
    """At most ``most`` frequent pre-tokens with their ids, as decimals joined by spaces."""
    work = Workspace(documents.sparkSession)
    counts = work.keep(piece_counts(documents))
    words = frequent(counts, most).where(F.length("piece") > 0).select("piece")
    slots = documents.sparkSession.sparkContext.defaultParallelism
    ids = words.repartition(4 * slots).select("piece", F.array_join(merge_ids(F.col("piece"), ranks), " ").alias("ids"))
    found = {row["piece"]: row["ids"] for row in ids.collect()}
    work.drop(counts)
    return found


class TextEncoder:
    """Ids of texts from a dictionary of words, with other words merged; a worker keeps it for its next tasks."""

    def __init__(self, rank_file: bytes, words: dict[str, str]):
        self.rank_file, self.words = rank_file, words

    @cached_property
    def merge(self):
        return byte_pairs.merger(byte_pairs.read_ranks(self.rank_file))

    @cached_property
    def after_space(self) -> byte_pairs.Memo:
        return byte_pairs.Memo(lambda unit: self.ids_of(" " + unit), limit=100_000)

    def ids_of(self, text: str) -> str:
        return " ".join(self.words.get(piece) or " ".join(map(str, self.merge(piece))) for piece in byte_pairs.pieces(text))

    def encode(self, text: str) -> str:
        first, *rest = byte_pairs.units(text)
        found = [self.ids_of(first)] if first else []
        found.extend(map(self.after_space.__getitem__, rest))
        return " ".join(found)


def encode_texts(documents: DataFrame, rank_file: bytes, most: int = DICTIONARY_WORDS) -> DataFrame:
    """``doc_id, ids`` for each row: the text's ids as decimals joined by spaces.

    A null text counts as empty and has no ids.  Repeated rows and null ids
    give a row each; other columns are ignored.
    """
    words = word_dictionary(documents, byte_pairs.read_ranks(rank_file), most)
    shared = documents.sparkSession.sparkContext.broadcast(TextEncoder(rank_file, words))
    make = lambda: lambda doc_id, text, encoder=shared.value: (doc_id, encoder.encode(text or ""))
    return map_rows_with(documents.select(F.col("doc_id").cast("long"), "text"), make, "doc_id long, ids string")


@lru_cache(maxsize=1)
def decoder(rank_file: bytes):
    """A function from ids, as decimals joined by spaces, to the bytes they stand for."""
    token_bytes = {str(rank): token for token, rank in byte_pairs.read_ranks(rank_file).items()}
    return lambda ids: b"".join(map(token_bytes.__getitem__, ids.split()))


def decode_ids(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """``doc_id, content`` for each row of ``doc_id, ids``: the encoded text's bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(rank_file)

    def make():
        decode = decoder(shared.value)
        return lambda doc_id, ids: (doc_id, decode(ids or ""))

    return map_rows_with(encoded.select("doc_id", "ids"), make, "doc_id long, content binary")


def digest_round_trip(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """Digests of each row's ids and of their decoded bytes, to compare stored token files with their texts."""
    shared = encoded.sparkSession.sparkContext.broadcast(rank_file)

    def make():
        decode = decoder(shared.value)

        def row(doc_id, ids):
            return (doc_id, ids.count(" ") + 1 if ids else 0, hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(decode(ids)).hexdigest())

        return row

    return map_rows_with(encoded.select("doc_id", "ids"), make, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's ids and their decoded bytes, as digests."""
    rank_file = tokenizer_file("byte_bpe_50k.tiktoken")
    return digest_round_trip(encode_texts(read_table(spark, data_dir, "documents"), rank_file), rank_file)
