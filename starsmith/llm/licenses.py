"""License detection by diagonal voting.

Every run of three words of a text votes for the places of a license notice
that hold the same three words.  Votes of one copy lie on one diagonal (word
position in the text minus position in the notice); inserted or missing words
move the rest to a neighbouring diagonal.  Neighbours are merged into spans,
and a span counts when it covers enough of the notice and has the words that
tell its license from others.  Names of licenses must stand as they are.
"""

from __future__ import annotations

import re
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsmith.llm.common import CASED_WORD, attach, gram_hashes, words_of

GRAM_WORDS = 3
# Words that may be inserted or missing between two merged diagonals.
MAX_SHIFT = 4
MIN_COVERAGE = 0.6

# Phrases that name a license wherever their words stand together.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)
# Ways to write the terms that a Creative Commons license adds to attribution.
NC, SA = ("NonCommercial", "Non Commercial"), ("ShareAlike", "Share Alike")
ND = ("NoDerivatives", "NoDerivs", "No Derivatives", "No Derivs", "No Derivative Works")
# Names of licenses up to their version, which is left open.  Of names that start at the same word the longest counts.
NAMES = tuple(
    (label, " ".join(("Creative Commons Attribution", *terms)))
    for label, added in (("cc-by", ()), ("cc-by-nc", (NC,)), ("cc-by-sa", (SA,)), ("cc-by-nd", (ND,)),
                         ("cc-by-nc-sa", (NC, SA)), ("cc-by-nc-nd", (NC, ND)))
    for terms in product(*added))
GNU = (("gpl", ""), ("lgpl", "Lesser "), ("agpl", "Affero "))
# Openings of common license notices; a copy may differ in some words, but not in those between brackets.
NOTICES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("apache-2", "Licensed under [the Apache License], Version 2.0 (the \"License\"); you may not use this file except "
                 "in compliance with the License. You may obtain a copy of the License at"),
    *((label, f"This program is free software: you can redistribute it and/or modify it under the terms of the [GNU "
              f"{kind}General Public License] as published by the Free Software Foundation") for label, kind in GNU),
    *((label, f"licensed under the [GNU {kind}General Public License], version") for label, kind in GNU),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("mpl-2", "This Source Code Form is subject to the terms of the [Mozilla Public License], v. 2.0"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted"),
    ("all-rights-reserved", "all rights reserved"),
)


def _needed(text: str) -> list[int]:
    """The places of the word runs between the brackets of a notice."""
    before, _, rest = text.partition("[")
    first, n = (len(re.findall("[A-Za-z0-9]+", part)) for part in (before, rest.partition("]")[0]))
    return list(range(first, first + n - GRAM_WORDS + 1))


def template_grams(spark: SparkSession) -> DataFrame:
    """Each template's word runs: ``gram``, ``template``, ``place``, ``grams`` in all, ``needed`` places, ``label``, ``kind``."""
    kinds = (("phrase", PHRASES), ("name", NAMES), ("notice", NOTICES))
    rows = [(label, text, kind, _needed(text)) for kind, templates in kinds for label, text in templates]
    templates = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)],
                                      "template int, label string, text string, kind string, needed array<int>")
    templates = templates.withColumn("words", words_of(F.col("text")))
    n = F.size("words") - GRAM_WORDS + 1
    return templates.withColumn("hashes", gram_hashes(F.col("words"), GRAM_WORDS)).select(
        "template", "label", "kind", "needed", n.alias("grams"), F.posexplode(F.slice("hashes", F.lit(1), n)).alias("place", "gram"))


def license_spans(docs: DataFrame) -> DataFrame:
    """Verified copies of templates: ``doc_id``, ``text_hash``, ``label``, ``kind``, ``start`` (word) and ``coverage``."""
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words_of(F.col("text")).alias("words"))
    # A plain explode would add a filter on the array, which repeats all the work behind it.
    grams = texts.withColumn("hashes", gram_hashes(F.col("words"), GRAM_WORDS)).select(
        "doc_id", "text_hash", F.posexplode_outer("hashes").alias("position", "gram"))
    # The templates are the few notices above, so every executor can hold them.
    votes = grams.join(F.broadcast(template_grams(docs.sparkSession)), "gram").distinct()
    copy = ["doc_id", "text_hash", "template", "label", "kind", "needed", "grams"]
    diagonals = votes.groupBy(*copy, (F.col("position") - F.col("place")).alias("diagonal")).agg(
        F.min("position").alias("start"), F.collect_set("place").alias("places"))
    in_order = Window.partitionBy(*copy).orderBy("diagonal")
    # The words of phrases and names must stand together, so their diagonals never merge.
    exact = F.col("kind") != "notice"
    apart = exact | (F.col("diagonal") - F.lag("diagonal").over(in_order) > MAX_SHIFT)
    spans = (
        diagonals.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("apart").over(in_order))
        .groupBy(*copy, "span").agg(F.min("start").alias("start"),
                                    F.array_distinct(F.flatten(F.collect_list("places"))).alias("places")))
    coverage = F.size("places") / F.col("grams")
    found = spans.withColumn("coverage", coverage).where(
        (F.col("coverage") >= F.when(exact, 1.0).otherwise(MIN_COVERAGE)) & (F.size(F.array_except("needed", "places")) == 0))
    longest = F.max("grams").over(Window.partitionBy("doc_id", "text_hash", "kind", "start"))
    return found.withColumn("longest", longest).where((F.col("kind") != "name") | (F.col("grams") == F.col("longest"))).select(
        "doc_id", "text_hash", "label", "kind", F.col("start").cast("bigint").alias("start"), "coverage")


def find_licenses(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: its words, the places that name a license, and the licenses found.

    ``phrases`` are the labels of exact phrases, with their number of places and
    the first and last starting word; ``labels`` also has those of names and notices, and
    ``score`` is the largest part of a template found.  Needs ``doc_id`` and
    ``text`` and ignores other columns.  A null text is empty, and repeated
    rows keep one result each.
    """
    exact = F.col("kind") == "phrase"
    found = license_spans(docs).groupBy("doc_id", "text_hash").agg(
        F.count_if(exact).alias("places"),
        F.min(F.when(exact, F.col("start"))).alias("first_word"), F.max(F.when(exact, F.col("start"))).alias("last_word"),
        F.array_sort(F.collect_set(F.when(exact, F.col("label")))).alias("phrases"),
        F.array_sort(F.collect_set("label")).alias("labels"), F.max("coverage").alias("score"))
    n_words = F.coalesce(F.regexp_count("text", F.lit(CASED_WORD)), F.lit(0)).cast("bigint")
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), n_words.alias("n_words"))
    none = F.array().cast("array<string>")
    return attach(rows, found).select(
        "doc_id", "n_words", F.coalesce("places", F.lit(0).cast("bigint")).alias("places"), "first_word",
        "last_word", F.coalesce("phrases", none).alias("phrases"), F.coalesce("labels", none).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
