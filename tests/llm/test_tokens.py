"""Token operators against the tokenizer libraries, on texts made up for the test."""

import hashlib
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from logpulse.llm import byte_encoding, byte_pairs, packing, token_counts
from logpulse.llm.shared import tokenizer_file

PARTS = [*"ab's 1\n\t  \x1c\x85\xa0é٣中!?_ΣİÉ", "<|endoftext|>", "'ll", " the", "  ", "\r\n", "²", "aaaaaaaaaaaaaaaa", " thing"]


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(1)
    made = ["".join(pick.choices(PARTS, k=pick.randint(0, 40))) for _ in range(400)]
    return [None, "", " ", "long " * 30_000, "x" * 50_000, *made, made[0]]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, text, "clash", 7) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, n long").repartition(4)


def test_token_counts_equal_the_library(documents, texts):
    content = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_str(content.decode())
    for row in token_counts.count_tokens(documents, content, limit=20).collect():
        text = texts[row.doc_id] or ""
        many = len(library.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), many, many > 20)


@pytest.mark.parametrize("dictionary", [0, 30, 100_000])
def test_encoding_and_decoding(documents, texts, dictionary):
    """The ids don't depend on how many words the dictionary holds, and decode to the text."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encode = byte_pairs.merger(byte_pairs.read_ranks(ranks))
    encoded = byte_encoding.encode_texts(documents, ranks, dictionary)
    decoded = {row.doc_id: bytes(row.content) for row in byte_encoding.decode_ids(encoded, ranks).collect()}
    for row in encoded.collect():
        text = texts[row.doc_id] or ""
        assert row.ids == " ".join(map(str, encode(text)))
        assert decoded[row.doc_id] == text.encode()


def test_word_ids_equal_the_library(texts):
    content = tokenizer_file("word_bpe_49k.json")
    library, encode = Tokenizer.from_str(content.decode()), packing.word_encoder(content)
    for text in filter(None, texts):
        assert np.frombuffer(encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_word_ids_of_characters_new_to_unicode():
    content = tokenizer_file("word_bpe_49k.json")
    library, encode = Tokenizer.from_str(content.decode()), packing.word_encoder(content)
    for text in [*(f"A{chr(c)}b {chr(c)}" for c in (0x1C89, 0x558, 0x208F, 0x2FE0, 0xA7DC, 0x1E900, 0x1FAE9)), *map(chr, range(0x2000, 0x2E00))]:
        assert np.frombuffer(encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, hex(ord(text[-1]))


def test_packing_holds_every_piece_once(documents):
    content = tokenizer_file("word_bpe_49k.json")
    packed = packing.pack_documents(documents, content, capacity=64).toPandas().sort_values(["sequence_id", "offset"])
    by_sequence = packed.groupby("sequence_id")["length"]
    assert (by_sequence.cumsum() - packed["length"] == packed["offset"]).all() and by_sequence.sum().max() <= 64
    in_order = packed.sort_values(["doc_id", "piece"])
    assert (in_order.groupby("doc_id")["length"].cumsum() - in_order["length"] == in_order["start"]).all()
    assert set(packed["doc_id"]) == set(range(documents.count()))


def test_best_fit_and_its_bound():
    pick = np.random.default_rng(2)
    for _ in range(50):
        lengths = pick.integers(1, 100, pick.integers(1, 200))
        bins, offsets, made = packing.best_fit_decreasing(lengths, 100)
        assert np.bincount(bins, lengths).max() <= 100 and len(set(zip(bins, offsets))) == len(lengths)
        assert packing.fewest_bins(lengths, 100) <= made
    assert packing.fewest_bins(np.array([51] * 7), 100) == 7


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts.count_tokens(none, tokenizer_file("byte_bpe_50k.json")).count() == 0
    assert byte_encoding.encode_texts(none, tokenizer_file("byte_bpe_50k.tiktoken")).count() == 0
    assert packing.pack_documents(none, tokenizer_file("word_bpe_49k.json")).count() == 0


def test_digests(spark):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    rows = byte_encoding.digest_round_trip(spark.createDataFrame([(1, "15496 995"), (2, "")], "doc_id long, ids string"), ranks).collect()
    assert [(row.n_tokens, row.decoded_sha256) for row in rows] == [(2, hashlib.sha256(b"Hello world").hexdigest()), (0, hashlib.sha256(b"").hexdigest())]
