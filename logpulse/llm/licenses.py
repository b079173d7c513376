"""License statements in texts, found by votes along diagonals.

Every two and three words of a text in a row are joined by hash to their places
in the license templates.  Matches of one statement lie on one diagonal, the
text position less the template position.  Votes are counted for each diagonal,
neighbouring diagonals are merged, as inserted or missing words shift a
statement, and a span counts if enough of its template's words stand there in
order.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logpulse.llm.shared import read_table, text_or_empty

# Short names of licenses; these and the longer ones count only where all words stand together.
PHRASES = (
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
)
NAMES = (
    ("apache license version 2 0", "apache-2.0"),
    ("gnu general public license version 3", "gpl-3.0"),
    ("gnu general public license version 2", "gpl-2.0"),
    ("gnu lesser general public license", "lgpl"),
    ("gnu affero general public license", "agpl"),
    ("cc by nc 4 0", "cc-by-nc-4.0"),
    ("cc by sa 4 0", "cc-by-sa-4.0"),
    ("creative commons attribution 4 0 international", "cc-by-4.0"),
    ("mozilla public license version 2 0", "mpl-2.0"),
    ("mozilla public license v 2 0", "mpl-2.0"),
    ("all rights reserved", "all-rights-reserved"),
)
# Usual notices, by paragraph; these count if enough of their words are there in order.
NOTICES = (
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "mit-text"),
    ("""to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge,
     publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
     furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall
     be included in all copies or substantial portions of the Software.""", "mit-text"),
    ("""Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
     granted, provided that the above copyright notice and this permission notice appear in all copies.""", "isc-text"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted", "bsd"),
    ("""Redistributions of source code must retain the above copyright notice, this list of conditions and the following
     disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
     following disclaimer in the documentation and/or other materials provided with the distribution.""", "bsd"),
    ("""you may not use this file except in compliance with the License. You may obtain a copy of the License at
     http://www.apache.org/licenses/LICENSE-2.0""", "apache-2.0"),
    ("""This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
     License as published by the Free Software Foundation""", "gpl-text"),
    ("""This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General
     Public License as published by the Free Software Foundation""", "lgpl"),
    ("""This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
     distributed with this file, You can obtain one at""", "mpl-2.0"),
    ("This is free and unencumbered software released into the public domain.", "unlicense"),
)
COVERED = 0.85
MOST_SHIFT = 2

_NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Runs of digits, letters and characters beyond ASCII, with A-Z in lower case.

    Two characters whose lower case holds an ASCII letter are set apart first.
    """
    plain = F.replace(F.replace(text, F.lit("K"), F.lit("ĸ")), F.lit("İ"), F.lit("ı"))
    return F.filter(F.split(F.lower(plain), _NOT_WORD), lambda word: word != "")


def template_grams(spark: SparkSession) -> DataFrame:
    """``template_gram, place, template, label, length, base, least``: each template's grams and their places.

    ``length`` counts the template's words, and ``least`` is the share of them that must be found.
    """
    rows = []
    for template, (text, label) in enumerate(PHRASES + NAMES + NOTICES):
        words = re.findall("[a-z0-9]+", text.lower())
        together = template < len(PHRASES + NAMES)
        size = 2 if together else 3
        rows += [(" ".join(words[place : place + size]), place, template, label, len(words), template < len(PHRASES), 1.0 if together else COVERED)
                 for place in range(len(words) - size + 1)]
    return spark.createDataFrame(rows, "template_gram string, place int, template int, label string, length int, base boolean, least double")


def license_matches(documents: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id, text_hash, n_words`` and, for each statement found, ``label, base, first, share``.

    A text without statements keeps one row, with these null.
    """
    spark = documents.sparkSession
    content = text_or_empty(text)
    words = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(content).alias("text_hash"), words_of(content).alias("words"))

    def join_words(one: Column, other: Column) -> Column:
        return F.concat_ws(" ", one, other)

    pairs = F.zip_with(F.slice("words", 1, F.greatest(F.size("words") - 1, F.lit(0))), F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))), join_words)
    grams = F.zip_with(pairs, F.slice("words", 3, F.greatest(F.size("words"), F.lit(1))), join_words)  # the last has two words
    texts = words.select("doc_id", "text_hash", F.size("words").alias("n_words"), grams.alias("grams_of_text"))
    places = texts.select("doc_id", "text_hash", "n_words", F.posexplode_outer("grams_of_text").alias("at", "three"))
    places = places.select("doc_id", "text_hash", "n_words", "at", F.explode(F.array("three", F.substring_index("three", " ", 2))).alias("gram"))
    known = template_grams(spark).withColumn("gram_hash", F.xxhash64("template_gram"))
    joined = (places.withColumn("gram_hash", F.xxhash64("gram")).join(F.broadcast(known), "gram_hash", "left")
              .where(F.col("at").isNull() | (F.col("at") == 0) | (F.col("gram") == F.col("template_gram"))))

    real = F.col("gram") == F.col("template_gram")
    of_template = ("label", "length", "base", "least")
    votes = (joined.select("doc_id", "text_hash", "n_words", *(F.when(real, F.col(c)).alias(c) for c in ("at", "place", "template", *of_template)))
             .groupBy("doc_id", "text_hash", "template", (F.col("at") - F.col("place")).alias("diagonal"))
             .agg(F.first("n_words").alias("n_words"), *(F.first(c).alias(c) for c in of_template), F.collect_set("place").alias("places"), F.min("at").alias("first")))

    # Words that stand together are on one diagonal; a notice may go on along the next ones.
    in_text = Window.partitionBy("doc_id", "text_hash", "template").orderBy("diagonal")
    apart = (F.col("least") == 1) | F.coalesce(F.col("diagonal") - F.lag("diagonal").over(in_text) > MOST_SHIFT, F.lit(True))
    found = F.transform("places", lambda place: F.struct((F.col("diagonal") + place).alias("at"), place.alias("place")))
    merged = (votes.withColumn("span", F.sum(apart.cast("int")).over(in_text))
              .groupBy("doc_id", "text_hash", "template", "span")
              .agg(F.first("n_words").alias("n_words"), *(F.first(c).alias(c) for c in of_template), F.min("first").alias("first"),
                   F.array_sort(F.flatten(F.collect_list(found))).alias("found"))
              .withColumn("share", words_in_order(F.col("found"), F.when(F.col("least") == 1, 2).otherwise(3)) / F.col("length")))
    enough = F.col("share") >= F.col("least")
    return merged.select("doc_id", "text_hash", "n_words", *(F.when(enough, F.col(c)).alias(c) for c in ("label", "base", "first", "share")))


def words_in_order(found: Column, size: Column) -> Column:
    """How many words of a template its grams cover, taking only those that come later in the text and in the template."""
    start = F.struct(F.lit(-1).alias("place"), F.lit(0).alias("until"), F.lit(0).alias("words"))

    def step(state: Column, gram: Column) -> Column:
        until = gram["place"] + size
        after = F.struct(gram["place"].alias("place"), until.alias("until"), (state["words"] + until - F.greatest(state["until"], gram["place"])).alias("words"))
        return F.when(gram["place"] > state["place"], after).otherwise(state)

    return F.aggregate(found, start, step, lambda state: state["words"])


def license_report(documents: DataFrame, text: str = "text") -> DataFrame:
    """For each text its number of words, the places of license names, labels, and a score.

    ``score`` is the largest covered share of a template, 0 without any.  A
    null text counts as empty.  Rows that repeat both id and text give one
    row; other columns are ignored.
    """
    found = license_matches(documents, text)
    base = F.col("base")

    def labels(of: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(of)), ",")

    return (found.groupBy("doc_id", "text_hash")
            .agg(F.max("n_words").cast("long").alias("n_words"), F.count(F.when(base, 1)).alias("n_base"),
                 F.min(F.when(base, F.col("first"))).cast("long").alias("first_word"), F.max(F.when(base, F.col("first"))).cast("long").alias("last_word"),
                 labels(F.when(base, F.col("label"))).alias("base_labels"), labels(F.col("label")).alias("labels"),
                 F.coalesce(F.max("share"), F.lit(0.0)).alias("score"))
            .drop("text_hash"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License statements of every document, to decide what may be used."""
    return license_report(read_table(spark, data_dir, "documents"))
