"""The corpus pipeline on a small table made up for the test."""

import random

import corpus_pipeline


def test_stages_keep_and_drop(spark, tmp_path):
    pick = random.Random(3)
    plain = ["river", "mountain", "letter", "window", "garden", "thing", "idea", "trading", "liquid", "riot"]
    rows = [(i, " ".join(pick.choices(plain, k=60) + (["idiot"] if i % 5 == 0 else [])), "en", "made", 0, i) for i in range(400)]
    rows += [(1001, rows[1][1] + " end", "en", "made", 0, 1), (1002, "write to x@y.z", None, None, None, 2), (1003, None, None, None, None, 3)]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, component long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    usual = spark.conf.get(corpus_pipeline.BATCH_ROWS)
    packed = corpus_pipeline.run(spark, folder).toPandas()
    assert spark.conf.get(corpus_pipeline.BATCH_ROWS) == usual
    assert set(packed["doc_id"]) == {i for i in range(400) if i % 5} | {1002, 1003}

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "component"]
    assert docs.where("doc_id = 1002").first().text == "write to [EMAIL]"


def test_near_copies_with_two_changed_words(spark):
    words = [f"word{i}" for i in range(100)]
    changed = ["new" if i in (30, 70) else word for i, word in enumerate(words)]
    other = ["new" if i in (20, 50, 80) else word for i, word in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed)), (3, " ".join(other))], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    assert {row.doc_id for row in kept.collect()} == {1, 3}
