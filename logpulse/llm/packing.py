"""Packing tokenized documents into training sequences of a fixed length.

Documents become pieces of at most one sequence.  Groups of pieces are packed
by best-fit decreasing.  Dual feasible functions give a lower bound on the
sequences that a group needs: a group that meets its bound is certified and
stays.  The groups with a gap exchange the pieces of their unfilled sequences
and are packed again.
"""

from __future__ import annotations

import re
import unicodedata
import zlib
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logpulse.llm import byte_pairs
from logpulse.llm.shared import Workspace, flat_map_with, read_table, tokenizer_file

CAPACITY = 2048
GROUP_PIECES = 8192
EXCHANGES = 2

_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+".replace(r"\s", byte_pairs.SPACE))
_CONTROL_SPACE = re.compile("[\x1c-\x1f]")
_SPACES = re.compile(f"[{byte_pairs.SPACE}]+")
_WORD_END = "\n"


@lru_cache(maxsize=1)  # a worker keeps it for its next tasks
def word_encoder(content: bytes):
    """A function from a text to its ids as little-endian bytes, for a tokenizer with word ends.

    Such a vocabulary joins a mark to each word's last byte before any other
    merge.  A line feed, which no word holds, stands for the mark here, so the
    byte-level merger applies.  Words with characters that Unicode added late, or
    not yet, go to the library, whose tables may know others than Python's.
    """
    vocabulary, special = byte_pairs.read_vocabulary(content)
    of = byte_pairs.visible_bytes()
    ranks = {}
    for shown, token in vocabulary.items():
        word, end = (shown[:-4], _WORD_END.encode()) if shown.endswith("</w>") and len(shown) > 4 else (shown, b"")
        ranks[bytes(of[c] for c in word) + end] = token
    merge = byte_pairs.merger(ranks, r"[^\n]+\n")

    library = lru_cache(lambda: Tokenizer.from_str(content.decode()))

    def encode(unit: str) -> bytes:
        if not unit.isascii() and any(unicodedata.ucd_3_2_0.category(c) == "Cn" for c in unit):
            return np.array(library().encode(unit, add_special_tokens=False).ids, "<u4").tobytes()
        ids: list[int] = []
        for part in byte_pairs.around(unit, special):
            if isinstance(part, int):
                ids.append(part)
            else:
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                ids += merge("".join(word + _WORD_END for word in _WORDS.findall(plain)))
        return np.array(ids, "<u4").tobytes()

    known = byte_pairs.Memo(encode)

    def encode_text(text: str) -> bytes:
        parts = _SPACES.split(text) if _CONTROL_SPACE.search(text) else text.split()
        return b"".join(map(known.__getitem__, parts))

    return encode_text


def tokenized_pieces(documents: DataFrame, content: bytes, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: each document's ids and ``end_id``, cut at ``capacity``."""
    shared = documents.sparkSession.sparkContext.broadcast(content)

    def make():
        encode = word_encoder(shared.value)
        end = np.array([end_id], "<u4").tobytes()

        def cut(doc_id, text):
            ids = encode(text or "") + end
            for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                part = ids[at : at + 4 * capacity]
                yield doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)

        return cut

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return flat_map_with(rows, make, "doc_id long, piece int, start long, length long, ids_crc32 long")


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins that ``lengths`` need, from two families of dual feasible functions.

    Each maps lengths so that what fits one bin still has a sum of at most one.
    """
    sizes = np.bincount(lengths, minlength=capacity + 1)[: capacity + 1].astype(np.int64)
    value = np.arange(capacity + 1, dtype=np.int64)
    count, total = np.cumsum(sizes), np.cumsum(sizes * value)
    least = -(-int(total[-1]) // capacity)
    # Lengths under k count nothing, those over capacity - k a whole bin.
    for k in range(1, capacity // 2 + 1):
        large = int(count[-1] - count[capacity - k])
        middle = int(total[capacity - k] - total[k - 1])
        least = max(least, large - (-middle // capacity))
    # Rounded to multiples of 1 / k, unless (k + 1) * length is a whole number of bins.
    for k in range(1, 21):
        scaled = (k + 1) * value
        whole = scaled % capacity == 0
        parts = np.where(whole, k * value, capacity * (scaled // capacity))
        least = max(least, -(-int((parts * sizes).sum()) // (k * capacity)))
    return least


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Bin and offset of each length, longest first into the fullest bin that has room; the number of bins."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    with_room, made = 0, 0  # with_room: bit r is set if a bin has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = with_room >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = open_bins[room].pop()
            if not open_bins[room]:
                with_room &= ~(1 << room)
        else:
            room, chosen, made = capacity, made, made + 1
        bins[i], offsets[i] = chosen, capacity - room
        if left := room - length:
            open_bins[left].append(chosen)
            with_room |= 1 << left
    return bins, offsets, made


def packed_groups(pieces: DataFrame, capacity: int, step: int, groups: int) -> DataFrame:
    """Pieces with ``sequence_id, offset``, and ``settled`` where the bin is full or its group meets its bound."""
    columns = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long, settled boolean"

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
        lengths = group["length"].to_numpy(np.int64)
        bins, offsets, made = best_fit_decreasing(lengths, capacity)
        filled = np.bincount(bins, lengths, made)
        settled = (filled[bins] == capacity) | (made == fewest_bins(lengths, capacity))
        number = (step << 56) + (int(key[0]) << 24) + bins
        return group.drop(columns="pack_group").assign(sequence_id=number, offset=offsets, settled=settled)

    group = F.pmod(F.xxhash64(F.monotonically_increasing_id(), F.lit(step)), F.lit(groups))
    return pieces.withColumn("pack_group", group).groupBy("pack_group").applyInPandas(pack, columns)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Each piece with the sequence that holds it and its offset there.

    Whole pieces fill sequences of their own.  The others are packed in groups
    of about ``group_pieces``; an exchange among groups with a gap is taken
    only if it saves sequences.
    """
    work = Workspace(pieces.sparkSession)
    rows = work.keep(pieces)
    done: list[DataFrame] = []
    for step in range(1 + EXCHANGES):
        many = rows.count()
        if not many:
            break
        packed = work.keep(packed_groups(rows, capacity, step, -(-many // group_pieces)))
        if step:
            bins = [x.select("sequence_id").distinct().count() for x in (before, packed)]
            if bins[1] >= bins[0]:
                done.append(before)
                break
        done.append(packed.where("settled"))
        before = packed.where("not settled")
        rows = before.select("doc_id", "piece", "start", "length", "ids_crc32")
    else:
        done.append(before)
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    result = (done or [packed_groups(rows, capacity, 0, 1)])[0].select(columns)
    for more in done[1:]:
        result = result.unionByName(more.select(columns))
    return result


def pack_documents(documents: DataFrame, content: bytes, capacity: int = CAPACITY) -> DataFrame:
    """Every document's pieces and their places in as few sequences as best-fit packing finds.

    A null text counts as empty and takes one place, for the end id.  Repeated
    rows are packed one by one; an empty table gives no rows; other columns
    are ignored.
    """
    return pack_pieces(tokenized_pieces(documents, content, capacity), capacity)


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
