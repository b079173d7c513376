"""Which tokens of two tokenizers cover the same text, and how often they meet in a corpus.

Every token covers a range of bytes, so a tokenizer's view of a text is a
sparse matrix of tokens by bytes.  The product of one such matrix with the
other's transpose links the tokens that overlap.  Where a link leaves both its
tokens behind, both tokenizers end a token: there a group ends.  Matrices of
tokens by groups then link all tokens that share a group.

Neither tokenizer joins text across a space that follows a word, so texts are
cut there.  A word's links are computed once, and a text's links are the
product of its words' counts and the matrix of words by linked ids.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from logpulse.llm.byte_pairs import SPACE, read_vocabulary, visible_bytes
from logpulse.llm.shared import Workspace, read_table, tokenizer_file

COMMON_PAIRS = 1 << 18  # at most so many pairs of ids, the commonest, are sent to every task
KNOWN_WORDS = 250_000  # words whose links a task remembers
CHARACTERS_AT_ONCE = 2_000_000
PRODUCTS_AT_ONCE = 4_000_000

MARKS = np.array([",", "|", ";", "\n"], object)  # between ids, sides, groups and words

_UNEVEN = re.compile(f" (?:[{SPACE}]|\\Z)")
_CUT = re.compile(f"(?<=[^{SPACE}]) |(?<! ) (?=[^{SPACE}])")


class Sparse(NamedTuple):
    """A matrix by rows: row ``i`` has ``values`` at ``columns`` from ``starts[i]`` to ``starts[i + 1]``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def rows_of(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, many: int) -> Sparse:
    """A matrix of ``many`` rows from its entries, which are in the order of ``rows``."""
    return Sparse(np.searchsorted(rows, np.arange(many + 1)), columns, values)


def summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, each with the sum of its values."""
    if len(keys) > 1 and (keys[1:] < keys[:-1]).any():
        order = np.argsort(keys, kind="stable")
        keys, values = keys[order], values[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
    return keys[first], np.add.reduceat(values, first) if len(keys) else values


def product(left: Sparse, right: Sparse, width: int) -> Sparse:
    """The product of two matrices; ``right`` has ``width`` columns.

    Each entry in a row of ``left`` adds a multiple of a row of ``right``, as
    in Gustavson's algorithm.  Rows are taken together up to a number of terms.
    """
    many = len(left.starts) - 1
    terms = np.concatenate(([0], np.cumsum(np.diff(right.starts)[left.columns])))
    found, start = [], 0
    while start < many:
        end = max(start + 1, int(np.searchsorted(terms[left.starts], terms[left.starts[start]] + PRODUCTS_AT_ONCE, "right")) - 1)
        entries = slice(left.starts[start], left.starts[end])
        inner, each = left.columns[entries], np.diff(terms[left.starts[start] : left.starts[end] + 1])
        at = np.arange(each.sum()) + np.repeat(right.starts[inner] - (terms[entries] - terms[left.starts[start]]), each)
        row = np.repeat(np.arange(start, end), np.diff(left.starts[start : end + 1]))
        found.append(summed(np.repeat(row, each) * width + right.columns[at], np.repeat(left.values[entries], each) * right.values[at]))
        start = end
    keys = np.concatenate([keys for keys, _ in found]) if found else np.empty(0, np.int64)
    values = np.concatenate([values for _, values in found]) if found else np.empty(0, np.int64)
    return rows_of(keys // width, keys % width, values, many)


def overlap_groups(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token of two sequences over the same bytes, given where their tokens end."""
    size = int(ends_a[-1]) if len(ends_a) else 0
    ones = np.ones(size, np.int64)
    by_bytes = Sparse(np.concatenate(([0], ends_a)), np.arange(size), ones)
    to_tokens = Sparse(np.arange(size + 1), np.repeat(np.arange(len(ends_b)), np.diff(ends_b, prepend=0)), ones)
    overlaps = product(by_bytes, to_tokens, max(1, len(ends_b)))
    a, b = np.repeat(np.arange(len(ends_a)), np.diff(overlaps.starts)), overlaps.columns
    group = np.cumsum(np.append(0, (np.diff(a) > 0) & (np.diff(b) > 0))) if size else np.empty(0, np.int64)
    return group[overlaps.starts[:-1]], group[np.unique(b, return_index=True)[1]]


def words_apart(text: str) -> list[str]:
    """A text after an added space, cut where both tokenizers begin anew; each word's first space is left out."""
    if text[0] != " " and not _UNEVEN.search(text):
        return text.split(" ")
    first, *others = _CUT.split(f" {text}")
    return others if not first else [first[1:], *others]


def same_bytes(ids: list[list[int]], token_bytes: list[bytes], contents: list[bytes]) -> np.ndarray:
    """Whether the bytes of each list of tokens, joined, are the content of the same place."""
    tokens = [token_bytes[i] for i in chain.from_iterable(ids)]
    ends = np.concatenate(([0], np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)))))
    sizes = np.diff(ends[np.concatenate(([0], np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)))))])
    wanted = np.fromiter(map(len, contents), np.int64, len(contents))
    same = sizes == wanted
    joined, content = (np.frombuffer(b"".join(held), np.uint8)[np.repeat(same, many)] for held, many in ((tokens, sizes), (contents, wanted)))
    same[np.repeat(np.flatnonzero(same), wanted[same])[joined != content]] = False
    return same


class Aligner:
    """Links between the tokens of a byte-level vocabulary and those of a piece vocabulary."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        self.a = Tokenizer.from_str(byte_level.decode())
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=pieces)
        ids, special = read_vocabulary(byte_level)
        shown = visible_bytes()
        self.bytes_a = [b""] * (1 + max((*ids.values(), *special.values())))
        for token, i in ids.items():
            self.bytes_a[i] = bytes(shown[c] for c in token)
        self.bytes_b = [self.piece_bytes(self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.size_b = len(self.bytes_b)
        self.lengths_a, self.lengths_b = (np.array(list(map(len, held))) for held in (self.bytes_a, self.bytes_b))
        self.numbers = np.array(list(map(str, range(max(len(self.bytes_a), self.size_b)))), object)
        self.forget()

    @staticmethod
    def piece_bytes(piece: str) -> bytes:
        if re.fullmatch("<0x[0-9A-F]{2}>", piece):
            return bytes([int(piece[3:5], 16)])
        return piece.replace("▁", " ").encode()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.written: list[str | None] = []  # None where the tokenizers don't give the text back
        self.sizes = np.empty((0, 4), np.int64)  # tokens of A and B, groups, links
        self.links = Sparse(np.zeros(1, np.int64), np.empty(0, np.int64), np.empty(0, np.int64))

    def learn(self, words: list[str]) -> None:
        """Align the tokens of new words, all of them in one go."""
        spaced = [f" {word}" for word in words]
        ids_a = [found.ids for found in self.a.encode_batch_fast(spaced, add_special_tokens=False)]
        space = [self.b.piece_to_id("▁")]
        ids_b = [ids if word else space for word, ids in zip(words, self.b.encode(words, num_threads=1), strict=True)]
        contents = list(map(str.encode, spaced))
        right = same_bytes(ids_a, self.bytes_a, contents) & same_bytes(ids_b, self.bytes_b, contents)
        for i in np.flatnonzero(~right):
            ids_a[i] = ids_b[i] = []
        flat_a, flat_b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (ids_a, ids_b))
        ends_a, ends_b = np.cumsum(self.lengths_a[flat_a]), np.cumsum(self.lengths_b[flat_b])
        group_a, group_b = overlap_groups(ends_a, ends_b)
        many_a, many_b = (np.fromiter(map(len, ids), np.int64, len(ids)) for ids in (ids_a, ids_b))
        groups = int(group_a[-1]) + 1 if len(group_a) else 0
        word_of = np.zeros(groups, np.int64)
        word_of[group_a] = np.repeat(np.arange(len(words)), many_a)

        # A repeated id in a group is one entry that counts as often.
        in_a, times_a = summed(group_a * len(self.bytes_a) + flat_a, np.ones(len(flat_a), np.int64))
        in_b, times_b = summed(group_b * self.size_b + flat_b, np.ones(len(flat_b), np.int64))
        shared = product(Sparse(np.arange(len(in_a) + 1), in_a // len(self.bytes_a), times_a),
                         rows_of(in_b // self.size_b, in_b % self.size_b, times_b, groups), self.size_b)
        entry = np.repeat(np.arange(len(in_a)), np.diff(shared.starts))
        width = len(self.bytes_a) * self.size_b
        keys, values = summed(word_of[in_a[entry] // len(self.bytes_a)] * width + in_a[entry] % len(self.bytes_a) * self.size_b + shared.columns, shared.values)
        new = rows_of(keys // width, keys % width, values, len(words))

        links = np.add.reduceat(np.append(values, 0), new.starts[:-1]) * (np.diff(new.starts) > 0)
        self.sizes = np.concatenate([self.sizes, np.column_stack([many_a, many_b, np.bincount(word_of, minlength=len(words)), links])])
        self.links = Sparse(np.append(self.links.starts, self.links.starts[-1] + new.starts[1:]), np.append(self.links.columns, new.columns), np.append(self.links.values, new.values))
        self.known |= {word: i for i, word in enumerate(words, len(self.known))}
        self.written += self.write(right, word_of, (flat_a, group_a), (flat_b, group_b))

    def write(self, right: np.ndarray, word_of: np.ndarray, a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> Iterator[str | None]:
        """Each word's groups as text: every id is followed by what parts it from the next."""
        ids, group = np.concatenate([a[0], b[0]]), np.concatenate([a[1], b[1]])
        side = np.repeat([0, 1], [len(a[0]), len(b[0])])
        order = np.argsort(2 * group + side, kind="stable")
        ids, group, side = ids[order], group[order], side[order]
        word = word_of[group]
        mark = np.zeros(len(ids), np.int64)
        mark[:-1] = np.select([word[1:] != word[:-1], group[1:] != group[:-1], side[1:] != side[:-1]], [3, 2, 1])
        parts = np.empty((len(ids), 2), object)
        parts[:, 0], parts[:, 1] = self.numbers[ids], MARKS[mark]
        texts = iter("".join(parts.ravel()[:-1]).split("\n"))
        return (next(texts) if fine else None for fine in right)

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], Sparse]:
        """Sizes of each text, its groups' digest, and how often it links each pair of ids."""
        words = [words_apart(text) if text else [] for text in texts]
        new = set(chain.from_iterable(words)).difference(self.known)
        if len(self.known) + len(new) > KNOWN_WORDS and self.known:
            self.forget()
            new = set(chain.from_iterable(words))
        if new:
            self.learn(sorted(new))
        found = [[self.known[word] for word in held] for held in words]
        written = [[self.written[i] for i in held] for held in found]
        found = [[] if None in text else held for held, text in zip(found, written)]
        digests = [hashlib.sha256(";".join(text).encode()).hexdigest() if held else "" for held, text in zip(found, written)]
        starts = np.concatenate(([0], np.cumsum([len(held) for held in found])))
        column = np.fromiter(chain.from_iterable(found), np.int64, starts[-1])
        counts = Sparse(starts, column, np.ones(len(column), np.int64))
        total = np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(self.sizes[column], axis=0)])
        return total[starts[1:]] - total[starts[:-1]], digests, product(counts, self.links, len(self.bytes_a) * self.size_b)


ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>"


def align_tokens(documents: DataFrame, byte_level: bytes, pieces: bytes) -> DataFrame:
    """Tokens, groups and links of each text, and its linked pairs of ids with how often it links them.

    A pair is ``a * size + b``, where ``size`` is that of the piece vocabulary.
    """

    def run(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        aligner = Aligner(byte_level, pieces)

        def rows(ids, texts):
            sizes, digests, links = aligner.align(texts)
            lists = [pa.ListArray.from_arrays(pa.array(links.starts, pa.int32()), pa.array(x)) for x in (links.columns, links.values)]
            return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *map(pa.array, sizes.T.copy()), pa.array(digests, pa.string()), *lists],
                                              ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])

        ids, texts, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                ids.append(doc_id)
                texts.append(text or "")
                held += len(texts[-1]) + 100
                if held > CHARACTERS_AT_ONCE:
                    yield rows(ids, texts)
                    ids, texts, held = [], [], 0
        if ids:
            yield rows(ids, texts)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ALIGNED)


def pair_counts(aligned: DataFrame, size_b: int) -> DataFrame:
    """``pair, n, best``: how many texts link a pair, and whether its first id has no pair with more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    most = counts.groupBy(F.floor(F.col("pair") / size_b).alias("a")).agg(F.max("n").alias("most"))
    return counts.join(most, F.floor(F.col("pair") / size_b) == F.col("a")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def common_sums(aligned: DataFrame, common: pa.Table) -> DataFrame:
    """``row, n_best, count_sum`` over the links of common pairs; ``pairs, times`` are the others."""
    order = np.argsort(common["pair"].to_numpy())
    shared = aligned.sparkSession.sparkContext.broadcast([common[name].to_numpy()[order] for name in ("pair", "n", "best")])

    def run(batches):
        pairs, counts, best = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                row, lists, times = batch.slice(at, 2000).columns
                held, many = lists.flatten().to_numpy(), times.flatten().to_numpy()
                starts = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy())))
                place = np.minimum(np.searchsorted(pairs, held), max(0, len(pairs) - 1))
                known = pairs[place] == held if len(pairs) else np.zeros(len(held), bool)
                ends = lambda x, starts=starts: np.diff(np.concatenate(([0], np.cumsum(x)))[starts])
                n = np.where(known, counts[place], 0) if len(pairs) else np.zeros(len(held), np.int64)
                good = known & best[place] if len(pairs) else known
                rest = pa.array(np.concatenate(([0], np.cumsum(~known)))[starts], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [row, pa.array(ends(many * good)), pa.array(ends(many * n)), pa.ListArray.from_arrays(rest, pa.array(held[~known])), pa.ListArray.from_arrays(rest, pa.array(many[~known]))],
                    ["row", "n_best", "count_sum", "pairs", "times"])

    return aligned.select("row", "pairs", "times").mapInArrow(run, "row long, n_best long, count_sum long, pairs array<long>, times array<long>")


def compare_tokenizers(documents: DataFrame, byte_level: bytes, pieces: bytes, common: int = COMMON_PAIRS) -> DataFrame:
    """How the tokens of two vocabularies line up in each text, and how usual its links are.

    ``n_best`` counts the links that are their first id's commonest in the
    corpus, ``count_sum`` sums over the links how many texts hold the same
    one.  A text that is null or empty, or that a tokenizer doesn't give back,
    has no tokens.  Repeated rows and null ids give and count a row each; other
    columns are ignored.  The ``common`` commonest pairs are looked up where the
    text is, the others are joined.
    """
    work, size_b = Workspace(documents.sparkSession), SentencePieceProcessor(model_proto=pieces).get_piece_size()
    aligned = work.keep(align_tokens(documents, byte_level, pieces).withColumn("row", F.monotonically_increasing_id()))
    counts = work.keep(pair_counts(aligned, size_b))
    sums = common_sums(aligned, counts.orderBy(F.desc("n"), "pair").limit(common).toArrow())
    rare = sums.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("x")).select("row", "x.pairs", "x.times")
    rare = rare.join(counts, F.col("pairs") == F.col("pair")).select("row", F.when(F.col("best"), F.col("times")).otherwise(0).alias("n_best"), (F.col("times") * F.col("n")).alias("count_sum"))
    total = sums.select("row", "n_best", "count_sum").union(rare).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.join(total, "row").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the byte-level and the piece vocabulary agree on every document."""
    return compare_tokenizers(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
