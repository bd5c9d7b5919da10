"""Finding licence phrases and notices in texts by diagonal voting.

Every pair of neighbouring words is hashed and joined to its places in the templates. A
template's copy in a text lies on one diagonal (place in the text less place in the
template); a word added or left out moves the rest to the next diagonals. So votes are
counted by diagonal, neighbouring diagonals are merged, and spans that hold enough of the
template are kept. All of it is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Phrases that name a licence; each place counts.
PHRASES = [("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license")]
#: Openings of common notices, which may be slightly changed.
NOTICES = [
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files the software to deal in the software without restriction"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that "
            "the following conditions are met"),
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
            "public license as published by the free software foundation"),
]
#: All ASCII characters that aren't digits or lower-case letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words that must follow each other for a vote.
GRAM = 4
#: Diagonals at most this far apart belong to one copy.
DRIFT = 3
#: Part of a notice's words that a span must hold. Notices have at most 63 words.
COVER = 0.7
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: DataFrame) -> DataFrame:
    """Replace ``text`` by ``words``: its words with A-Z in lower case; other letters stay as they are."""
    becomes_ascii = F.col("text").contains("\u0130") | F.col("text").contains("\u212A")  # in lower(): i and k
    lower = F.when(becomes_ascii, F.translate("text", _UPPER, _LOWER)).otherwise(F.lower("text"))
    parts = text.withColumn("text", F.split(lower, SEPARATORS))
    before, after = (F.get("text", F.lit(0)) == "").cast("int"), (F.element_at("text", -1) == "").cast("int")
    return parts.select("row", "id", F.slice("text", before + 1, F.greatest(F.size("text") - before - after, F.lit(0))).alias("words"))


def _pair(sequence: Column | str, at: Column) -> Column:
    return F.xxhash64(F.get(sequence, at), F.get(sequence, at + 1))


def _template_places(docs: DataFrame) -> DataFrame:
    """Each place in each template with the hash of its word pair, and a place that every text has."""
    rows = [(k, label, k < len(PHRASES), text.split()) for k, (label, text) in enumerate(PHRASES + NOTICES)]
    templates = docs.sparkSession.createDataFrame(rows, "template int, label string, base boolean, all array<string>")
    size = F.least(F.size("all"), F.lit(GRAM))
    places = (templates.select("*", size.alias("size"), F.explode(F.sequence(F.lit(0), F.size("all") - size)).alias("at"))
              .select("template", "label", "base", "at", F.size("all").alias("total"), "size",
                      F.slice("all", F.col("at") + 1, F.col("size")).alias("gram"), _pair("all", F.col("at")).alias("pair")))
    head = places.limit(1).select(F.lit(-1).alias("template"), F.lit(None).cast("string").alias("label"), F.lit(False).alias("base"),
                                  F.lit(0).alias("at"), F.lit(0).alias("total"), F.lit(0).alias("size"),
                                  F.array().cast("array<string>").alias("gram"), F.lit(None).cast("long").alias("pair"))
    return places.unionByName(head).withColumn("pair", F.coalesce("pair", F.lit(0)))


def license_scan(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licence phrases and notices of every text.

    Returns a row for each input row: the id column, ``n_words``, ``n_base`` (places of the
    phrases), ``first_word`` and ``last_word`` (the first and last of those places, in words
    from 0, or null), ``base_labels`` and ``labels`` (of phrases, and of phrases and notices:
    distinct, sorted, joined by commas), ``score`` (the largest part of a template found) and
    ``spans`` (label, first word and word after the last, in order). A null text counts as
    empty. Rows with equal or null ids keep their own results. Other columns are ignored.
    """
    texts = _words(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"),
                               F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text")))
    # Place -1 meets the templates' empty place, so that a text without votes keeps its row.
    places = texts.select("row", "id", "words", F.explode(F.sequence(F.lit(-1), F.greatest(F.size("words") - 2, F.lit(-1)))).alias("word"))
    places = places.withColumn("pair", F.when(F.col("word") < 0, F.lit(0)).otherwise(_pair("words", F.col("word"))))
    votes = (places.join(F.broadcast(_template_places(docs)), "pair")
             .where((F.col("word") < 0) == (F.col("template") < 0))
             .where((F.col("word") < 0) | (F.slice("words", F.greatest(F.col("word"), F.lit(0)) + 1, F.col("size")) == F.col("gram")))
             .select("row", "id", F.size("words").alias("n_words"), "template", "label", "base", "total", "size", "word",
                     (F.col("word") - F.col("at")).alias("diagonal")))
    voted = F.expr("shiftleft(shiftleft(1L, size) - 1, int(word - diagonal))")  # a bit for each word of the template
    diagonals = (votes.groupBy("row", "id", "n_words", "template", "label", "base", "total", "size", "diagonal")
                 .agg(F.bit_or(voted).alias("held"), F.min("word").alias("first"), F.max("word").alias("last")))
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("base") | F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > DRIFT, F.lit(True))
    merged = (diagonals.withColumn("copy", F.sum(apart.cast("int")).over(along))
              .groupBy("row", "id", "n_words", "template", "label", "base", "total", "copy")
              .agg(F.bit_count(F.bit_or("held")).alias("held"), F.min("first").alias("first"),
                   F.max(F.col("last") + F.col("size")).alias("after")))
    cover = F.when(F.col("total") > 0, F.least(F.lit(1.0), F.col("held") / F.col("total"))).otherwise(0.0)
    found = (merged.withColumn("cover", cover)
             .withColumn("found", (F.col("cover") >= COVER) & (F.col("after") - F.col("first") <= 2 * F.col("total")))
             .withColumn("phrase", F.col("found") & F.col("base")))
    joined = lambda which: F.array_join(F.array_sort(F.collect_set(F.when(F.col(which), F.col("label")))), ",")
    place = F.when(F.col("phrase"), F.col("first")).cast("long")
    return (found.groupBy("row", "id").agg(
        F.max("n_words").cast("long").alias("n_words"), F.count_if("phrase").alias("n_base"), F.min(place).alias("first_word"),
        F.max(place).alias("last_word"), joined("phrase").alias("base_labels"), joined("found").alias("labels"),
        F.max(F.when(F.col("found"), F.col("cover")).otherwise(0.0)).alias("score"),
        F.array_sort(F.collect_list(F.when(F.col("found"), F.struct("first", "after", "label")))).alias("spans"))
        .drop("row").withColumnRenamed("id", id_column))
