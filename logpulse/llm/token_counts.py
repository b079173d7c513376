"""Token counts of whole texts, without building the ids.

Most pre-tokens of a text are vocabulary entries.  Which entries encode
alone as one token is proved once from the vocabulary; those pre-tokens are
counted directly and only the rest are merged.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.llm import byte_pairs
from logpulse.llm.shared import map_rows_with, read_table, tokenizer_file


def whole_tokens(vocabulary: dict[str, int], encode) -> list[str]:
    """The vocabulary's strings that are one pre-token and encode alone as their own id."""
    of = byte_pairs.visible_bytes()
    found = []
    for shown, token in vocabulary.items():
        try:
            text = bytes(of[c] for c in shown).decode()
        except UnicodeDecodeError:
            continue
        if len(byte_pairs.pieces(text)) == 1 and encode(text) == [token]:
            found.append(text)
    return found


@lru_cache(maxsize=1)  # a worker keeps it for its next tasks
def token_counter(content: bytes):
    """A function from a text to its number of tokens, for a byte-level tokenizer's JSON."""
    vocabulary, special = byte_pairs.read_vocabulary(content)
    of = byte_pairs.visible_bytes()
    encode = byte_pairs.merger({bytes(of[c] for c in shown): i for shown, i in vocabulary.items()})
    whole = dict.fromkeys(whole_tokens(vocabulary, encode), 1)

    def count(text: str) -> int:
        return sum(whole.get(piece) or len(encode(piece)) for piece in byte_pairs.pieces(text))

    after_space = byte_pairs.Memo(lambda unit: count(" " + unit))
    after_space.update((text[1:], 1) for text in whole if text[0] == " " and len(text) > 1)

    def count_text(text: str) -> int:
        total = 0
        for part in byte_pairs.around(text, special):
            if isinstance(part, int):
                total += 1
            elif part:
                first, *rest = byte_pairs.units(part)
                total += count(first) + sum(map(after_space.__getitem__, rest))
        return total

    return count_text


def count_tokens(documents: DataFrame, content: bytes, limit: int = 1024) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for each row of ``documents``.

    ``content`` is the tokenizer's JSON; its special tokens inside a text
    count as one.  A null text counts as empty, with no bytes and no tokens.
    Repeated rows and null ids give a row each; other columns are ignored.
    Each task keeps a bounded table of counts, whatever the size of its input.
    """
    shared = documents.sparkSession.sparkContext.broadcast(content)

    def make():
        count = token_counter(shared.value)

        def row(doc_id, text):
            n = count(text or "")
            return doc_id, len((text or "").encode()), n, n > limit

        return row

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text"))
    return map_rows_with(rows, make, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, to plan training budgets and find texts over the context."""
    return count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
