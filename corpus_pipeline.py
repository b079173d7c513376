"""From raw documents to packed training sequences, in stages.

Each stage takes what the one before kept: toxic documents go, one document
of each group of near copies stays, personal data is replaced, and the rest is
packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.llm import packing, personal_data, similar_texts, toxicity
from logpulse.llm.shared import Workspace, read_table, tokenizer_file


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the toxicity model, learned from the labels, doesn't reject."""
    labels = read_table(spark, sf_dir, "labels").where(~toxicity.held_out(F.col("doc_id")))
    return docs.where(toxicity.toxicity_scorer(docs, labels)("text") < toxicity.THRESHOLD)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of smallest id from each group of near copies; documents without an id stay.

    Near copies share at least 80 % of their runs of five words.
    """
    first = similar_texts.link_similar(docs, words_each=5, percent=80).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).union(docs.where("doc_id is null"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with personal data replaced by its kind, and their new lengths."""
    return personal_data.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's pieces and their places in training sequences."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("similar texts", keep_one_of_similar),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; each result is written and read again.

    Whole texts are long rows, so fewer than usual go to Python at once: a batch
    is held several times over by the executor and its Python worker.
    """
    work, usual = Workspace(spark), spark.conf.get(BATCH_ROWS)
    docs = read_table(spark, sf_dir, "documents")
    spark.conf.set(BATCH_ROWS, "1000")
    try:
        for _, stage in STAGES:
            docs = work.keep(stage(spark, docs, sf_dir))
    finally:
        spark.conf.set(BATCH_ROWS, usual)
    return docs
