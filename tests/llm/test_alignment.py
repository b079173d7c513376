"""Aligned tokens against a plain reading of both tokenizers, on texts made up for the test."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from logpulse.llm import token_alignment
from logpulse.llm.byte_pairs import read_vocabulary, visible_bytes
from logpulse.llm.shared import tokenizer_file

PARTS = [*"ab's 1\n\t \x1c\x85\xa0é٣中!?_ΣİÉ", "<|endoftext|>", "<s>", "'ll", " the", "  ", "   ", "\r\n", "aaaaaaaaaaa", " thing", "한국", "🙂", " ", " word"]


def plain(texts):
    """The same figures from whole texts, with every pair of tokens written out."""
    a_content, b_content = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    a, b = Tokenizer.from_str(a_content.decode()), SentencePieceProcessor(model_proto=b_content)
    a.encode_special_tokens = True
    shown, names = visible_bytes(), {i: token for token, i in read_vocabulary(a_content)[0].items()}

    def b_bytes(i):
        piece = b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()

    found = []
    for text in texts:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        of_a, of_b = [bytes(shown[c] for c in names[i]) for i in ids_a], [b_bytes(i) for i in ids_b]
        if not text or b"".join(of_a) != (" " + text).encode() or b"".join(of_b) != (" " + text).encode():
            found.append([])
            continue
        groups, i, j = [], 0, 0
        while i < len(ids_a):
            start_i, start_j, end_a, end_b = i, j, len(of_a[i]), len(of_b[j])
            i, j = i + 1, j + 1
            while end_a != end_b:
                if end_a < end_b:
                    end_a, i = end_a + len(of_a[i]), i + 1
                else:
                    end_b, j = end_b + len(of_b[j]), j + 1
            groups.append((ids_a[start_i:i], ids_b[start_j:j]))
        found.append(groups)

    links = [[(x, y) for held_a, held_b in groups for x in held_a for y in held_b] for groups in found]
    counts = Counter(pair for held in links for pair in set(held))
    most = defaultdict(int)
    for (x, _), n in counts.items():
        most[x] = max(most[x], n)
    join = lambda ids: ",".join(map(str, ids))
    for groups, held in zip(found, links):
        yield (sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(held), sum(counts[p] == most[p[0]] for p in held), sum(counts[p] for p in held),
               hashlib.sha256(";".join(f"{join(x)}|{join(y)}" for x, y in groups).encode()).hexdigest() if groups else "")


@pytest.mark.parametrize("common", [0, 40, 1 << 18])
def test_alignments_equal_a_plain_reading(spark, common):
    pick = random.Random(5)
    texts = ["", " ", "a ", " a", "  ", "x▁y", "word " * 3000, "a" * 3000, *("".join(pick.choices(PARTS, k=pick.randint(0, 40))) for _ in range(400))]
    texts += texts[10:20]
    rows = [(i, text, "clash") for i, text in enumerate(texts)] + [(None, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, pairs string").repartition(3)
    got = {row[0]: tuple(row)[1:] for row in token_alignment.compare_tokenizers(documents, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"), common).collect()}
    assert len(got) == len(rows) and got.pop(None) == (0, 0, 0, 0, 0, 0, "")
    for i, expected in enumerate(plain(texts)):
        assert got[i] == expected, texts[i]


def test_forgotten_words_are_aligned_again(monkeypatch):
    aligner = token_alignment.Aligner(tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    texts = [" ".join(random.Random(i).choices(PARTS, k=20)) for i in range(60)]
    first = [aligner.align([text]) for text in texts]
    monkeypatch.setattr(token_alignment, "KNOWN_WORDS", 25)
    for text, (sizes, digests, links) in zip(texts, first):
        again = aligner.align([text])
        assert (again[0] == sizes).all() and again[1] == digests and all(map(np.array_equal, again[2], links))


def test_tokens_are_compared_with_their_words_in_one_go():
    tokens = [b" a", b"b", b" ", b"xy"]
    ids, words = [[0, 1], [2], [3], [0], [], [1, 1]], [b" ab", b" ", b" x", b" b", b"b", b"bb"]
    assert token_alignment.same_bytes(ids, tokens, words).tolist() == [True, True, False, False, False, True]
    assert token_alignment.same_bytes([], tokens, []).tolist() == []


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.compare_tokenizers(none, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")).count() == 0
