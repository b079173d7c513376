"""Shift-resistant fingerprints of texts, from content-defined chunks.

A rolling gear hash places chunk boundaries by what stands around them, so an
edit changes only the chunks that it touches.  A fingerprint is the set of
chunk digests with their lengths; the shared length over the smaller total is
how far one text contains the other.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

import numpy as np
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.llm.shared import arrow_schema, as_batch, flat_map_with, read_table

# Chunk lengths in bytes.  Up to the usual length a boundary needs two more
# zero bits than after it, which keeps lengths near the usual one.
SHORTEST, USUAL, LONGEST = 8, 32, 128
STRICT_BITS, LOOSE_BITS = 6, 4
WINDOW = 32

_GEAR = np.array([int.from_bytes(hashlib.blake2b(bytes([b]), digest_size=4).digest(), "little") for b in range(256)], np.uint32)
_FIRST_ID = -(2**63)


def gear_hashes(content: bytes) -> np.ndarray:
    """At each byte, the sum of the last 32 bytes' gear values, each shifted by its distance."""
    hashes = _GEAR[np.frombuffer(content, np.uint8)]
    span = 1
    while span < WINDOW:
        longer = hashes.copy()
        longer[span:] += hashes[:-span] << np.uint32(span)
        hashes, span = longer, 2 * span
    return hashes


def chunk_ends(content: bytes) -> list[int]:
    """The ends of the text's chunks."""
    hashes = gear_hashes(content)
    loose = np.flatnonzero(hashes < 1 << (32 - LOOSE_BITS))
    strict = loose[hashes[loose] < 1 << (32 - STRICT_BITS)].tolist()
    loose, ends, start, size = loose.tolist(), [], 0, len(content)
    while start < size:
        end = min(start + LONGEST, size)
        i = bisect_left(strict, start + SHORTEST - 1)
        if i < len(strict) and strict[i] < start + USUAL:
            end = strict[i] + 1
        else:
            i = bisect_left(loose, start + USUAL)
            if i < len(loose) and loose[i] < end:
                end = loose[i] + 1
        ends.append(end)
        start = end
    return ends


def chunk_lengths(text: str) -> dict[int, int]:
    """Digest and length of each distinct chunk."""
    content, start, found = text.encode(), 0, {}
    for end in chunk_ends(content):
        found[xxhash.xxh32_intdigest(content[start:end])] = end - start
        start = end
    return found


def fingerprint(chunks: dict[int, int]) -> str:
    """The chunks as text: eight hex digits of digest and two of length each, in order of digest."""
    return "".join(f"{digest:08x}{length:02x}" for digest, length in sorted(chunks.items()))


def containment(one: dict[int, int], other: dict[int, int]) -> float:
    """The length of shared chunks over the smaller total; 1 for two empty texts, 0 if one is empty."""
    if not one or not other:
        return float(not one and not other)
    shared = sum(one[digest] for digest in one.keys() & other.keys())
    return min(1.0, shared / min(sum(one.values()), sum(other.values())))


def block_heads(ids: DataFrame, blocks: int) -> list[int]:
    """Ids that begin ranges of about equal size, in descending order; the first is the largest.

    They come from a sample of about twenty ids a range.
    """
    many, largest = ids.agg(F.count("*"), F.max("id")).first()
    if not many:
        return []
    every = max(1, many // (20 * blocks))
    sample = sorted({row["id"] for row in ids.where(F.pmod(F.xxhash64("id"), F.lit(every)) == 0).collect()} - {largest}, reverse=True)
    step = max(1, len(sample) // blocks)
    return [largest, *sample[step::step]]


def with_next(documents: DataFrame, make, schema: str, blocks: int | None = None) -> DataFrame:
    """Rows that ``make()(doc_id, text, prepared, next_prepared)`` gives for each document and the next one.

    Documents follow each other by descending id, the largest after the
    smallest.  ``make()`` returns a pair of functions: one prepares a text,
    the other takes an id and two prepared texts.  Ranges of ids are sorted
    apart; a range's first document also goes, as a guest, to the range before.
    Texts are compressed for the way.
    """
    spark = documents.sparkSession
    blocks = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_FIRST_ID)).alias("id"), "text")
    heads = block_heads(rows.select("id"), blocks)
    if not heads:
        return spark.createDataFrame([], schema)
    ascending = heads[::-1]
    count, held = len(heads), arrow_schema(spark, schema)

    def deal():
        pack = zstandard.ZstdCompressor(level=3).compress

        def to_blocks(doc_id, text):
            at = bisect_left(ascending, doc_id)
            block = count - 1 - at
            packed = pack((text or "").encode())
            yield block, False, doc_id, packed
            if ascending[at] == doc_id:
                yield (block - 1) % count, True, doc_id, packed

        return to_blocks

    def walk(batches):
        prepare, combine = make()
        unpack = zstandard.ZstdDecompressor().decompress
        last, out = None, []
        for batch in batches:
            for block, guest, doc_id, packed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if guest and last is None:
                    continue
                now = prepare(unpack(packed).decode())
                if last is not None:
                    out.append(combine(None if last[0] == _FIRST_ID else last[0], last[1], now))
                last = None if guest else (doc_id, now)
                if len(out) >= 2000:
                    yield as_batch(out, held)
                    out = []
        if out:
            yield as_batch(out, held)

    dealt = flat_map_with(rows, deal, "block int, guest boolean, id long, packed binary", 2000)
    return (dealt.repartitionById(count, F.col("block")).sortWithinPartitions("block", "guest", F.desc("id"), "packed")
            .mapInArrow(walk, schema))


def compare_edits(documents: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edited one, and how alike they are.

    The edit replaces the text's last third by the beginning of the next
    document's.  ``near_edited`` and ``near_next`` compare the text's
    fingerprint with those of the edited text and the next document: the
    first should be high, the second low.  A null text counts as empty; a
    null id comes last; documents of one id follow each other in a fixed
    order; a lone document is its own next; other columns are ignored.
    """

    def make():
        def prepare(text):
            return text, chunk_lengths(text)

        def combine(doc_id, own, after):
            text, chunks = own
            replaced = len(text) // 3
            edited = text[: len(text) - replaced] + after[0][:replaced]
            other = chunk_lengths(edited)
            return (doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), fingerprint(chunks), fingerprint(other),
                    containment(chunks, other), containment(chunks, after[1]))

        return prepare, combine

    return with_next(documents, make, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                      "edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document, held against an edit of a third of its text."""
    return compare_edits(read_table(spark, data_dir, "documents"))
