"""Texts whose word shingles overlap almost wholly, found without comparing all pairs.

Two sets with a high Jaccard similarity differ in few shingles.  Shingles are
hashed into more segments than that, so at least one segment is the same in
both; where segments would get too small, fewer of them also match if they
differ by one shingle.  The subsets in each segment are joined by hash, and
the pairs found are verified on the whole sets.

Large groups of copies aren't expanded into pairs.  A first round compares the
members of a bucket only with the first and the previous one.  Later rounds
compare only members that are still in different components, until none is left.
"""

from __future__ import annotations

from bisect import bisect_right
from functools import cache
from math import exp

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logpulse.llm.components import connected_components
from logpulse.llm.shared import Workspace, flat_map_with, map_rows_with, read_table

SHINGLE_WORDS = 4
PERCENT = 85
LEAST_IN_SEGMENT = 5  # shingles that a segment should hold on average
LEAST_IN_MANY = 3  # the same where segments are many and spare ones make up for the empty
DEALS = 16
BLOCK_MEMBERS = 1024
HOT_SHARE = 10_000  # at most so many sets are common enough to be named to every task

_MIX = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _FACTORS[1]
    return values ^ (values >> np.uint64(32))


def shingle_hasher(words_each: int = SHINGLE_WORDS):
    """A function from a text to the sorted 64-bit hashes of its distinct word shingles.

    A text with fewer words is one shingle; one without words has none.  Words
    are hashed each time, which is quicker than to look them up and keeps none.
    """

    def hashes(text: str) -> np.ndarray:
        words = text.encode().lower().split()
        if not words:
            return np.empty(0, np.uint64)
        if len(words) < words_each:
            return np.array([xxhash.xxh64_intdigest(b" ".join(words), seed=len(words))], np.uint64)
        each = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
        many = len(words) - words_each + 1
        total = np.zeros(many, np.uint64)
        for i in range(words_each):
            total = mixed(total + each[i : i + many] * _FACTORS[i % 8])
        return np.unique(total)

    return hashes


def most_different(one: int, other: int, percent: int) -> int:
    """How many shingles sets of these sizes may not share if they link; below 0 if they can't."""
    total = one + other
    shared = -(-percent * total // (100 + percent))
    return total - 2 * shared if shared <= min(one, other) else -1


@cache
def bands(percent: int) -> list[int]:
    """Sizes at which bands begin; a set links only within its band and the next ones on either side."""
    starts = [1]
    while starts[-1] < 2**40:
        starts.append(max(starts[-1] + 1, starts[-1] * 100 // percent))
    return starts


def most_apart(size: int, largest: int, percent: int) -> int:
    """How many shingles a set of ``size`` may not share with one that it links to, of at most ``largest``."""
    total = size + min(largest, size * 100 // percent)
    return max(t - 2 * -(-percent * t // (100 + percent)) for t in (total, total - 1))


@cache
def allocation(band: int, percent: int) -> tuple[int, int]:
    """Segments of a band that must match, and those that may differ by one shingle.

    A difference spoils one of the former, and it takes two to spoil one of the
    latter, so together they withstand the differences that the band's
    largest sets may have.  Of the allocations whose segments aren't too small, the
    one with the fewest signatures is taken.  Spare segments make up for those too
    small to tell anything.
    """
    start, end = bands(percent)[band : band + 2]
    needed = 1 + most_apart(end - 1, end - 1, percent)
    if needed == 1:
        return 0, 0  # only equal sets link
    if start / needed >= LEAST_IN_MANY and needed > 8:
        return needed + 2 + int(2 * needed * exp(-start / needed)), 0
    options = [(needed - 2 * loose if needed > 2 * loose else 0, loose) for loose in range((needed + 1) // 2 + 1)]
    wide = [x for x in options if start / sum(x) >= LEAST_IN_SEGMENT] or options[-1:]
    return min(wide, key=lambda x: x[0] + x[1] * (1 + start / sum(x)))


def band_signatures(shingles: np.ndarray, band: int, percent: int) -> list[np.ndarray]:
    """The hashes of a set's segments in one band, and of loose segments less one shingle.

    Empty segments and those emptied by leaving out a shingle are alike in
    unrelated sets, so they have no signature.  If the others don't withstand as
    many differences as the set may have, the shingles are dealt out anew.  Of two
    sets that link, both have the signatures of the first deal that suits one.
    """
    strict, loose = allocation(band, percent)
    many, found = strict + loose, []
    if not many:
        return found
    needed = 1 + most_apart(len(shingles), bands(percent)[band + 1] - 1, percent)
    for deal in range(DEALS):
        spread = mixed(shingles + np.uint64(int(_FACTORS[deal % 8]) * (2 * deal + 1) % 2**64))
        segment = (spread % np.uint64(many)).astype(np.int64)
        sums = np.zeros(many, np.uint64)
        np.add.at(sums, segment, spread)
        name = mixed(np.arange(many, dtype=np.uint64) + np.uint64((band << 40) + (deal << 32)))
        held = np.bincount(segment, minlength=many)
        found.append(mixed(sums + name)[held > 0])
        if loose:
            without = (segment >= strict) & (held[segment] > 1)
            found.append(mixed(sums[segment[without]] - spread[without] + name[segment[without]]))
        if np.count_nonzero(held[:strict]) + 2 * np.count_nonzero(held[strict:] > 1) >= needed:
            break
    else:  # no deal suits this set, nor perhaps those that link to it
        found.append(mixed(np.array([band], np.uint64)))
    return found


def signatures(shingles: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Hashes of which sets that link share at least one, unless they are equal.

    There are many for each set, so they have 48 bits, which take less room
    than 64.  Sets that meet by chance are told apart later.
    """
    if not len(shingles):
        return np.empty(0, np.uint64)
    band = bisect_right(bands(percent), len(shingles)) - 1
    found = band_signatures(shingles, band, percent)
    # A larger partner may stand in a later band.
    while (start := bands(percent)[band + 1]) * percent <= 100 * len(shingles):
        band += 1
        if most_different(len(shingles), start, percent) >= 0:
            found += band_signatures(shingles, band, percent)
    return np.unique(np.concatenate(found) >> np.uint64(16)) if found else np.empty(0, np.uint64)


def parity(shingles: np.ndarray) -> bytes:
    """A bit for each hash value modulo the number of bits, set if an odd number of shingles has it.

    The bits in which two of them differ are never more than the shingles in
    which the sets do.
    """
    bits = 1 << max(8, (2 * len(shingles)).bit_length())
    odd = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def folded(held: bytes, size: int) -> np.ndarray:
    """A parity brought to ``size`` bytes, in 64-bit words."""
    return np.bitwise_xor.reduce(np.frombuffer(held, np.uint64).reshape(-1, size // 8), axis=0)


def shingle_sets(documents: DataFrame, words_each: int) -> DataFrame:
    """``doc_id, n_shingles, member, odd, packed``: ``member`` names the set, ``odd`` is its parity, ``packed`` the text."""

    def make():
        hashes, pack = shingle_hasher(words_each), zstandard.ZstdCompressor(level=3).compress

        def row(doc_id, text):
            found = hashes(text or "")
            return doc_id, len(found), xxhash.xxh64_intdigest(found.tobytes()) >> 1, parity(found), pack((text or "").encode())

        return row

    return map_rows_with(documents.select(F.col("doc_id").cast("long"), "text"), make, "doc_id long, n_shingles long, member long, odd binary, packed binary")


def set_signatures(documents: DataFrame, common: dict[int, int], words_each: int, percent: int) -> DataFrame:
    """``signature, member`` for every text; of the sets in ``common`` only for the document given there."""
    shared = documents.sparkSession.sparkContext.broadcast(common)

    def sign(batches):
        hashes, only = shingle_hasher(words_each), shared.value
        found, members, held = [], [], 0

        def flush():
            keys = np.concatenate(found).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.repeat(members, [len(x) for x in found]), pa.int64())], ["signature", "member"])

        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                shingles = hashes(text or "")
                member = xxhash.xxh64_intdigest(shingles.tobytes()) >> 1
                if only.get(member, doc_id) == doc_id:
                    found.append(signatures(shingles, percent))
                    members.append(member)
                    held += len(found[-1])
                if held > 500_000:
                    yield flush()
                    found, members, held = [], [], 0
        if found:
            yield flush()

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, "signature long, member long")


def verified(pairs: DataFrame, texts: DataFrame, words_each: int, percent: int) -> DataFrame:
    """The ``a, b`` of ``pairs`` whose whole sets link.  Only the texts of those pairs are moved."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("member")).distinct()
    texts = texts.join(needed, "member", "left_semi")

    def make():
        hashes, unpack = shingle_hasher(words_each), zstandard.ZstdDecompressor().decompress
        last: list = [None, None]

        def check(a, b, text_a, text_b):
            if last[0] != a:
                last[:] = a, hashes(unpack(text_a).decode())
            one, other = last[1], hashes(unpack(text_b).decode())
            shared = len(np.intersect1d(one, other, assume_unique=True))
            if 100 * shared >= percent * (len(one) + len(other) - shared):
                yield a, b

        return check

    side = lambda name: texts.select(F.col("member").alias(name), F.col("packed").alias(f"text_{name}"))
    return flat_map_with(pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "text_a", "text_b"), make, "a long, b long")


def may_link(one, other, percent: int) -> bool:
    """Whether two sets can link by their sizes and parities, each given as ``size, parity``."""
    most = most_different(one[0], other[0], percent)
    size = min(len(one[1]), len(other[1]))
    return most >= 0 and int(np.bitwise_count(folded(one[1], size) ^ folded(other[1], size)).sum()) <= most


def different_buckets(buckets: DataFrame) -> DataFrame:
    """``buckets`` without those that hold the same members as another one.

    Sets that are alike, but not enough to link, meet in many buckets.
    """
    held = buckets.groupBy("signature").agg(F.bit_xor(F.xxhash64("member")).alias("held"), F.count("*").alias("many"))
    return buckets.join(held.groupBy("held", "many").agg(F.min("signature").alias("signature")), "signature", "left_semi")


def first_pairs(buckets: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of each member with its bucket's first and with the previous one, if they can link."""
    in_order = Window.partitionBy("signature").orderBy("member")
    near = buckets.select("member", F.first("member").over(in_order).alias("first"), F.lag("member").over(in_order).alias("previous"))
    pairs = (near.select("member", F.explode(F.array("first", "previous")).alias("a"))
             .where("a < member").select("a", F.col("member").alias("b")).distinct())
    side = lambda name: sets.select(F.col("member").alias(name), F.struct("n_shingles", "odd").alias(f"set_{name}"))

    def make():
        return lambda a, b, one, other: [(a, b)] if may_link(tuple(one.values()), tuple(other.values()), percent) else []

    return flat_map_with(pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "set_a", "set_b"), make, "a long, b long")


def cross_pairs(buckets: DataFrame, sets: DataFrame, components: DataFrame, skip: int, few: int, percent: int) -> DataFrame:
    """Pairs ``a, b`` of one bucket but different components that can link.

    For each component in a bucket, the ``few`` pairs that differ least are
    given, without the first ``skip``; ``more`` says if there were others.
    """
    named = buckets.join(components, F.col("member") == F.col("node"), "left").select("signature", "member", F.coalesce("component", "member").alias("component"))
    mixed_up = named.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("members")).where("low < high")
    place = F.floor((F.row_number().over(Window.partitionBy("signature").orderBy("member")) - 1) / BLOCK_MEMBERS)
    rows = (named.join(mixed_up.select("signature", F.floor((F.col("members") - 1) / BLOCK_MEMBERS).alias("last")), "signature")
            .withColumn("block", F.when(F.col("last") == 0, F.lit(0)).otherwise(place)))
    # Large buckets are compared block by block, each two blocks in a group of their own.
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), "last"))).withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    rows = rows.join(sets.select("member", "n_shingles", "odd"), "member").select("signature", "low", "high", "block", "member", "component", "n_shingles", "odd")

    def compare(group):
        size = min(len(row[7]) for row in group)
        bits = np.stack([folded(row[7], size) for row in group])
        sizes, component = np.array([row[6] for row in group]), np.array([row[5] for row in group])
        found = []
        for i in range(1, len(group)):
            total = sizes[:i] + sizes[i]
            needed = -(-percent * total // (100 + percent))
            apart = np.bitwise_count(bits[:i] ^ bits[i]).sum(axis=1)
            other = np.flatnonzero((component[:i] != component[i]) & (needed <= np.minimum(sizes[:i], sizes[i])) & (apart <= total - 2 * needed))
            if len(other):
                found.append((apart[other], other, np.full(len(other), i)))
        if not found:
            return
        apart, one, other = map(np.concatenate, zip(*found, strict=True))
        ends = np.concatenate([component[one], component[other]])
        order = np.lexsort((np.tile(apart, 2), ends))
        starts = np.searchsorted(ends[order], ends[order])
        place = np.arange(len(order)) - starts
        pair = order % max(1, len(apart))
        more = len(np.unique(pair[place < few])) < len(apart)
        for i in np.unique(pair[(place >= skip) & (place < few)]):
            yield *sorted((group[one[i]][4], group[other[i]][4])), more

    def walk(batches):
        group, key, out = [], None, []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if row[:3] != key:
                    out.extend(compare(group) if len(group) > 1 else ())
                    group, key = [], row[:3]
                    if len(out) > 20_000:
                        yield pairs_batch(out)
                        out = []
                group.append(row)
        out.extend(compare(group) if len(group) > 1 else ())
        if out:
            yield pairs_batch(out)

    dealt = rows.repartition("signature", "low", "high").sortWithinPartitions("signature", "low", "high", "member")
    return dealt.mapInArrow(walk, "a long, b long, more boolean").groupBy("a", "b").agg(F.max("more").alias("more"))


def pairs_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.bool_()), strict=True)], ["a", "b", "more"])


def link_similar(documents: DataFrame, words_each: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``documents``.

    Two texts link if their sets of word shingles have a Jaccard similarity of
    at least ``percent`` hundredths; a component is named by its smallest id.
    A text without words, or null, links with nothing.  Repeated rows and null
    ids give a row each; other columns are ignored.
    """
    spark = documents.sparkSession
    work = Workspace(spark)
    texts = work.keep(shingle_sets(documents, words_each))
    sets = work.keep(texts.where("n_shingles > 0").groupBy("member").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("odd").alias("odd"), F.count("*").alias("copies")))
    many = texts.count()
    common = {row["member"]: row["doc_id"] for row in sets.where(F.col("copies") > max(10, many // HOT_SHARE)).select("member", "doc_id").collect()}

    every = Window.partitionBy("signature")
    members = set_signatures(documents, common, words_each, percent)
    buckets = work.keep(members.withColumns({"low": F.min("member").over(every), "high": F.max("member").over(every)})
                        .where("low < high").select("signature", "member").distinct())
    buckets = work.keep(different_buckets(buckets))
    # Of equal sets, the text of one document is compared.
    wanted = buckets.select("member").distinct().join(sets, "member").select(F.col("member").alias("wanted"), F.col("doc_id").alias("of"))
    held = texts.join(wanted, (F.col("member") == F.col("wanted")) & F.col("doc_id").eqNullSafe(F.col("of"))).select("member", "packed")
    packed = work.keep(held.dropDuplicates(["member"]))

    links = work.keep(verified(first_pairs(buckets, sets, percent), packed, words_each, percent))
    components, skip, few = work.keep(connected_components(links)), 0, 1
    while True:
        pairs = work.keep(cross_pairs(buckets, sets, components, skip, few, percent))
        new = work.keep(verified(pairs.select("a", "b"), packed, words_each, percent))
        if not new.isEmpty():
            links = links.union(new)
            components, skip = work.keep(connected_components(links)), 0
        elif pairs.where("more").isEmpty():
            break
        else:
            skip, few = few, few * 16  # those tried don't link

    grouped = texts.join(components, F.col("member") == F.col("node"), "left").withColumn("group", F.coalesce("component", "member"))
    # Copies are counted together first, so a hot group is small before it is joined.
    least = grouped.where("n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("least"))
    return (grouped.join(least, "group", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id")))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-identical documents, of which training needs one."""
    return link_similar(read_table(spark, data_dir, "documents"))
