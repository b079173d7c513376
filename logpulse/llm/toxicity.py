"""Toxicity scores of texts, also where insults are disguised.

Words written with digits and signs for letters, with letters repeated or set
apart, are restored first: a Viterbi search over the letters that each sign
may stand for, and the places where a word may end, picks the likeliest words
under a character model, counted over all texts.  A logistic model over words and their beginnings then scores the
restored text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.llm.byte_pairs import Memo
from logpulse.llm.shared import Workspace, flat_map_with, read_table

SAMPLE_DOCUMENTS = 12_000  # labelled texts that the model is fitted on, at most
THRESHOLD = 0.7
MOST_FEATURES = 4096

LETTERS = "abcdefghijklmnopqrstuvwxyzßàâäçèéêëíîïñóôöùúûüœ"
# Signs and the letters that they are written for.
DISGUISES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e"}
DISGUISE_COST, REPEAT_COST = 1.0, 2.0
RARE = 4  # times a context must be seen to count as much as the shorter one

_EDGE = 0  # anything between words
_INDEX = {letter: i for i, letter in enumerate(LETTERS, 1)}
_SIZE = len(LETTERS) + 1
_SIGN = r"(?:[^\W_]|[@$!|+(€])"
_SET_APART = re.compile(rf"(?<![\w@$|+€])(?:{_SIGN}[ .*_-]){{3,}}{_SIGN}(?!\w)")
_WORD = re.compile(r"[^\W\d_]+")
_PART = re.compile(r"(?:[^\W_]|[@$!|+(€])+")
_TWO_LETTERS = re.compile(r"[^\W\d_][\W\d_]*[^\W\d_]")
_ODD = re.compile(r"[0-9@$!|+(€]\w|([^\W\d_])\1")
_RUN = re.compile(r"(.)\1{2,}", re.DOTALL)


def letter_model(documents: DataFrame, text: str = "text") -> np.ndarray:
    """Logarithms of how likely each letter follows three others, counted over all texts.

    The end of a word counts as a letter.  Rare contexts lean on shorter ones.
    """

    def count(batches):
        table = np.zeros(0x250, np.int64)
        for letter, i in _INDEX.items():
            table[[ord(letter), ord(letter.upper()) if len(letter.upper()) == 1 else ord(letter)]] = i
        total = np.zeros(_SIZE**4, np.int64)
        found, held = [], 0
        for batch in batches:
            for value in batch.column(0).to_pylist():
                points = np.frombuffer((value or "").encode("utf-32-le"), np.uint32)
                letters = np.concatenate(([_EDGE], table[np.minimum(points, len(table) - 1)], [_EDGE]))
                letters = letters[np.append(True, (letters[1:] != _EDGE) | (letters[:-1] != _EDGE))]
                pairs = letters[:-1] * _SIZE + letters[1:]
                found.append(pairs[:-2] * _SIZE**2 + pairs[2:])
                held += len(letters)
                if held > 2_000_000:
                    total += np.bincount(np.concatenate(found), minlength=len(total))
                    found, held = [], 0
        if found:
            total += np.bincount(np.concatenate(found), minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(total[seen])], ["letters", "n"])

    counts = documents.select(text).mapInArrow(count, "letters int, n long").groupBy("letters").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(_SIZE**4, np.float32)
    table[counts["letters"].to_numpy()] = counts["n"].to_numpy()
    table = table.reshape((_SIZE,) * 4)
    likely = np.float32(1 / _SIZE)
    for before in (3, 2, 1, 0):
        seen = table.sum(axis=tuple(range(before))) if before else table
        likely = (seen + RARE * likely) / (seen.sum(axis=-1, keepdims=True) + RARE)
    return np.log(likely).ravel()


def restore_words(written: str, model: memoryview) -> list[str]:
    """The likeliest words behind ``written``.

    Each sign is a letter of its own or repeats the one before; at signs that
    stand for no letter, a word may end or go on.
    """
    best: dict[int, tuple[float, tuple | None]] = {_EDGE: (0.0, None)}  # by the last three letters
    for sign in _RUN.sub(r"\1\1", written.lower()):
        options = sign if sign in _INDEX else DISGUISES.get(sign, "")
        after = {} if options else dict(best)
        cost = 0.0 if sign in _INDEX else DISGUISE_COST
        for last, (score, path) in best.items():
            steps = [(last % _SIZE**2 * _SIZE + _INDEX[x], score + model[last * _SIZE + _INDEX[x]] - cost, (path, x)) for x in options]
            steps += [(last, score - REPEAT_COST - cost, path) for x in options if last % _SIZE == _INDEX[x]]
            if not options and last % _SIZE != _EDGE:
                steps.append((last % _SIZE**2 * _SIZE + _EDGE, score + model[last * _SIZE + _EDGE], (path, " ")))
            for to, total, longer in steps:
                if to not in after or after[to][0] < total:
                    after[to] = total, longer
        best = after
    _, path = max(((score + (model[last * _SIZE + _EDGE] if last % _SIZE else 0.0), path) for last, (score, path) in best.items()), key=lambda x: x[0])
    letters = []
    while path:
        path, letter = path
        letters.append(letter)
    return "".join(reversed(letters)).split()


def word_features(word: str) -> list[int]:
    """Hashes of the word and of its first four to seven letters."""
    return [xxhash.xxh32_intdigest(word + " "), *(xxhash.xxh32_intdigest(word[:n]) for n in range(4, min(len(word), 7) + 1))]


def features_by_token(model: np.ndarray, known=None) -> Memo:
    """The features of a token or of letters set apart, with those of the restored words; only ``known`` ones if given."""
    table = memoryview(model)

    def of(token: str) -> tuple[int, ...]:
        lower = token.lower()
        words = _WORD.findall(lower)
        apart = _SET_APART.search(lower)
        if len(token) > 3 and (apart or _ODD.search(lower)) and _TWO_LETTERS.search(lower):
            words += restore_words(lower, table)
            parts = _PART.findall(lower)
            if apart:
                words += restore_words("".join(parts), table)
            elif len(parts) > 1:
                words += (word for part in parts if _ODD.search(part) for word in restore_words(part, table))
        found = {feature for word in words if len(word) > 2 for feature in word_features(word)}
        return tuple(found if known is None else found & known)

    return Memo(of, 150_000)


def text_features(text: str, by_token: Memo) -> set[int]:
    tokens = set(text.split())
    tokens.update(_SET_APART.findall(text))
    found: set[int] = set()
    found.update(*filter(None, map(by_token.__getitem__, tokens)))
    return found


def labelled_features(documents: DataFrame, labels: DataFrame, model: Broadcast, most: int) -> DataFrame:
    """``toxic, features`` of at most about ``most`` labelled texts, chosen by a hash of their ids."""
    known = labels.where("toxic is not null and doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "toxic").dropDuplicates(["doc_id"])
    part = min(1.0, most / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(part * 1_000_000))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("toxic").cast("int"))

    def make():
        by_token = features_by_token(model.value)
        return lambda text, toxic: [(toxic, list(text_features(text or "", by_token)))]

    return flat_map_with(rows, make, "toxic int, features array<long>", 200)


def telling_features(texts: DataFrame) -> tuple[np.ndarray, list[list[int]]]:
    """Labels of ``texts`` and those of their features that surely stand more often in toxic ones.

    Spark counts the features, so only the chosen ones come to the driver.
    """
    many, toxic = texts.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    known: set[int] = set()
    if 0 < toxic < many:
        counts = (texts.select("toxic", F.explode("features").alias("feature")).groupBy("feature")
                  .agg((F.sum("toxic") + 0.5).alias("bad"), (F.sum(1 - F.col("toxic")) + 0.5).alias("good")).where("bad > 5"))
        sure = F.log(F.col("bad") / F.col("good")) - float(np.log(toxic / (many - toxic))) - 2 * F.sqrt(1 / F.col("bad") + 1 / F.col("good"))
        known.update(row["feature"] for row in counts.withColumn("sure", sure).where("sure > 0").orderBy(F.desc("sure"), "feature").limit(MOST_FEATURES).collect())
    held = flat_map_with(texts, lambda: lambda toxic, features: [(toxic, sorted(known.intersection(features)))], "toxic int, features array<long>").collect()
    held.sort()
    return np.array([row["toxic"] for row in held], float), [row["features"] for row in held]


def fit(toxic: np.ndarray, features: list[list[int]], steps: int = 400, shrink: float = 2e-4) -> tuple[float, dict[int, float]]:
    """Bias and weights of a sparse logistic model.

    A penalty on the weights' sum leaves out features that others explain.
    """
    many = len(toxic)
    if not many or toxic.min() == toxic.max():
        return (20.0 if many and toxic[0] else -20.0), {}
    row = np.repeat(np.arange(many), [len(x) for x in features])
    chosen, column = np.unique(np.array([x for held in features for x in held], np.int64), return_inverse=True)

    weights, bias, seen, seen_bias = np.zeros(len(chosen)), 0.0, np.full(len(chosen), 1e-8), 1e-8
    balance = np.where(toxic > 0, many / (2 * toxic.sum()), many / (2 * (many - toxic.sum())))
    for _ in range(steps):
        margin = bias + np.bincount(row, weights[column], many)
        error = balance * (1 / (1 + np.exp(-margin)) - toxic) / many
        slope = np.bincount(column, error[row], len(chosen))
        seen += slope**2
        seen_bias += error.sum() ** 2
        rate = 0.5 / np.sqrt(seen)
        weights -= rate * slope
        weights = np.maximum(weights - rate * shrink, 0.0)
        bias -= 0.5 * error.sum() / np.sqrt(seen_bias)
    return float(bias), {int(c): float(w) for c, w in zip(chosen, weights, strict=True) if w > 0}


def toxicity_scorer(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS):
    """A function from a text column to its score, from 0 to 1, learned from ``labels`` of ``documents``.

    ``labels`` has ``doc_id, toxic``.  The character model is counted over all
    texts; the classifier sees at most about ``sample`` labelled ones.  A null
    text counts as empty, and without labels every text scores about 0.
    """
    model = documents.sparkSession.sparkContext.broadcast(letter_model(documents))
    texts = Workspace(documents.sparkSession).keep(labelled_features(documents, labels, model, sample))
    bias, weights = fit(*telling_features(texts))
    shared = documents.sparkSession.sparkContext.broadcast((bias, weights))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        start, weight = shared.value
        by_token = features_by_token(model.value, weight.keys())
        for texts in batches:
            margins = [start + sum(map(weight.__getitem__, text_features(text or "", by_token))) for text in texts]
            yield pd.Series(1 / (1 + np.exp(-np.clip(margins, -30, 30))))

    return score


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from learning, to judge the model by: a third of the ids."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 3 == 1


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for each row; labels of held-out documents aren't used."""
    score = toxicity_scorer(documents, labels.where(~held_out(F.col("doc_id"))))
    scored = documents.select(F.col("doc_id").cast("long").alias("doc_id"), held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    return score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
