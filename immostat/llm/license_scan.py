"""Find licence notices in documents by diagonal voting, with built-in Spark SQL functions only.

Every run of three words is hashed and joined to the places where it stands in a licence
template. Each hit votes for a diagonal, the distance between its place in the document
and in the template: the words of a notice that was copied vote for the same one.
Neighbouring diagonals are merged, so a word more or less doesn't break a notice, and the
covered share of the template decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAM = 3
NEIGHBOUR = 2
MIN_COVERAGE = 0.75
#: Shorter templates are only found word for word, since a single word can tell two licences apart.
SHORT = 12

#: Phrases whose every place counts, with their labels.
PHRASES = (("mit", "under the mit license"), ("apache-2", "apache license version 2"), ("cc-by-nc", "cc by nc"))

#: Usual wordings of notices, with their labels.
NOTICES = (
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("gpl-2", "gnu general public license version 2"),
    ("gpl-3", "gnu general public license version 3"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("agpl-3", "gnu affero general public license version 3"),
    ("agpl", "under the terms of the gnu affero general public license"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at http www apache org licenses license 2 0 "
                 "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis "
                 "without warranties or conditions of any kind either express or implied"),
    ("mit", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software "
            "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability"),
    ("bsd", "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer "
            "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
            "provided that the above copyright notice and this permission notice appear in all copies"),
    ("epl-2", "this program and the accompanying materials are made available under the terms of the eclipse public license 2 0"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not distributed with this file you can obtain one at"),
    ("unlicense", "this is free and unencumbered software released into the public domain anyone is free to copy modify publish use compile sell or distribute this software"),
    ("cc-by", "creative commons attribution 3 0 unported"),
    ("lgpl", "under the terms of the gnu lesser general public license"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial"),
)


def words_of(text: Column) -> Column:
    """The words of a text: letters and digits, A-Z in lower case, and everything beyond ASCII."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _grams(words: Column) -> Column:
    """Hashes of every run of three words; the last two places have none."""
    return F.transform(words, lambda word, at: F.when(at + GRAM <= F.size(words), F.xxhash64(word, F.get(words, at + 1), F.get(words, at + 2))))


def _templates(spark, phrases, notices) -> DataFrame:
    """One row per run of three words of each template: its hash, words and place."""
    rows = [(k, label, k < len(phrases), text) for k, (label, text) in enumerate([*phrases, *notices])]
    texts = spark.createDataFrame(rows, "template int, label string, base boolean, text string").withColumn("parts", F.split("text", " "))
    placed = texts.select("template", "label", "base", "parts", F.posexplode(_grams(F.col("parts"))).alias("template_at", "gram"))
    return placed.where("gram is not null").select(
        "template", "label", "base", F.size("parts").alias("length"), "template_at", "gram", F.slice("parts", F.col("template_at") + 1, GRAM).alias("gram_words")
    )


def notices(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", phrases=PHRASES, wordings=NOTICES) -> DataFrame:
    """Rows (id, template, label, base, first_word, last_word, coverage): the spans where a template is found.

    ``base`` marks the phrases. Rows with a NULL id are passed over.
    """
    words = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("id"), words_of(F.col(text_column)).alias("words"))
    placed = words.select("id", "words", F.posexplode(_grams(F.col("words"))).alias("at", "gram"))
    templates = F.broadcast(_templates(docs.sparkSession, phrases, wordings))
    hits = placed.join(templates, "gram").where(F.slice("words", F.col("at") + 1, GRAM) == F.col("gram_words"))
    diagonals = (
        hits.groupBy("id", "template", "label", "base", "length", (F.col("at") - F.col("template_at")).alias("diagonal"))
        .agg(F.collect_set("template_at").alias("places"))
    )
    in_template = Window.partitionBy("id", "template").orderBy("diagonal")
    apart = F.col("base") | (F.col("diagonal") - F.lag("diagonal", 1, -1_000_000).over(in_template) > NEIGHBOUR)
    bands = diagonals.withColumn("apart", apart.cast("int")).withColumn("band", F.sum("apart").over(in_template))
    covered = F.size(F.array_distinct(F.flatten(F.transform(F.flatten(F.collect_list("places")), lambda p: F.sequence(p, p + GRAM - 1)))))
    first, last = F.min(F.col("diagonal") + F.array_min("places")), F.max(F.col("diagonal") + F.array_max("places")) + GRAM - 1
    spans = bands.groupBy("id", "template", "label", "base", "length", "band").agg(
        first.alias("first_word"), last.alias("last_word"), covered.alias("covered")
    )
    coverage = F.col("covered") / F.col("length")
    least = F.when(F.col("length") <= SHORT, 1.0).otherwise(MIN_COVERAGE)
    return spans.withColumn("coverage", coverage).where(coverage >= least).select(
        F.col("id").alias(id_column), "template", "label", "base", "first_word", "last_word", "coverage"
    )


def summary(docs: DataFrame, found: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its words, how often and where phrases stand, all labels, and the best coverage.

    NULL and empty texts have no words and no labels; repeated rows each have their row.
    """
    labels = lambda which: F.array_join(F.array_sort(F.collect_set(which)), ",")
    base = lambda column: F.when(F.col("base"), F.col(column))
    by_doc = found.groupBy(id_column).agg(
        F.count(base("template")).alias("n_base"), F.min(base("first_word")).cast("long").alias("first_word"), F.max(base("first_word")).cast("long").alias("last_word"),
        labels(base("label")).alias("base_labels"), labels(F.col("label")).alias("labels"), F.max("coverage").alias("score"),
    )
    sizes = docs.select(id_column, F.size(words_of(F.col(text_column))).cast("long").alias("n_words"))
    return sizes.join(by_doc, id_column, "left").fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}).select(
        id_column, "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"
    )
