"""Find licence notices in documents and name their licence family.

A logistic regression over hashed word n-grams sorts every paragraph into a licence family or the
unknown class. It is trained on notices written from the forms and names below and on paragraphs of the
corpus itself, and calibrated on other paragraphs of the corpus. A prediction counts only if the
paragraph also holds most of a known notice of that family. Paragraphs are lines, and lines joined with those
after them, since notices are often wrapped. All work is done by DataFrame functions and
Spark's own learning library.
"""

from __future__ import annotations

import math
import re

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UNKNOWN = "unknown"
WRAPPED = 4  # lines that a wrapped notice may run over
REACH = 200  # characters on either side of a line's end that are read for a wrapped notice, more than the longest one has

# How notices name a licence.
FORMS = (
    "Licensed under the {}.", "Licensed under {}.", "Released under the {}.", "This work is licensed under the {}.",
    "This work is licensed under a {}.", "This program is distributed under the terms of the {}.",
    "This software is made available under the {}.", "You may use this file under the terms of the {}.",
    "See the {} for details.", "License: {}", "SPDX-License-Identifier: {}",
)

# Licence families and the names they go by.
NAMES = {
    "AGPL": ("GNU Affero General Public License", "GNU Affero General Public License, version 3", "AGPL-3.0", "AGPLv3"),
    "Apache": ("Apache License, Version 2.0", "Apache License", "Apache 2.0 License", "Apache-2.0"),
    "BSD": ("BSD License", "BSD 3-Clause License", "BSD 2-Clause License", "BSD-3-Clause", "BSD-2-Clause"),
    "CC-BY": ("CC BY 4.0", "CC BY 3.0", "Creative Commons Attribution 4.0 International License", "CC-BY-4.0"),
    "CC-BY-NC": ("CC BY-NC 4.0", "CC BY-NC 3.0", "Creative Commons Attribution-NonCommercial 4.0 International License", "CC-BY-NC-4.0"),
    "CC-BY-SA": ("CC BY-SA 4.0", "CC BY-SA 3.0", "Creative Commons Attribution-ShareAlike 4.0 International License", "CC-BY-SA-4.0"),
    "CC0": ("CC0 1.0", "CC0 1.0 Universal Public Domain Dedication", "CC0-1.0"),
    "GPL": ("GNU General Public License", "GNU General Public License, version 2", "GNU General Public License, version 3", "GPL-3.0", "GPL-2.0", "GPLv3"),
    "ISC": ("ISC License", "ISC"),
    "LGPL": ("GNU Lesser General Public License", "GNU Lesser General Public License, version 2.1", "LGPL-2.1", "LGPL-3.0"),
    "MIT": ("MIT License", "The MIT License", "MIT"),
    "MPL": ("Mozilla Public License, version 2.0", "Mozilla Public License", "MPL-2.0"),
}

# Opening words of licence texts that are often pasted whole.
OPENINGS = {
    "MIT": ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",),
    "BSD": ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",),
    "ISC": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",),
    "GPL": ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",),
    "MPL": ("This Source Code Form is subject to the terms of the Mozilla Public License",),
}


# Words that keep a paragraph out of the unknown class's training rows.
LICENSE_WORDS = r"(?i)licen[cs]|copyright|redistribut|permission is|spdx|\b(mit|isc|cc0|bsd|gpl)\b"


def _with_grams(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add array column ``name``: the lower-cased words of ``text`` and pairs of neighbouring words."""
    words = rows.withColumn("_words", F.regexp_extract_all(F.lower(text), F.lit("[a-z0-9.]*[a-z0-9]"), F.lit(0)))
    pairs = F.zip_with(F.col("_words"), F.slice("_words", 2, F.greatest(F.size("_words"), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    return words.withColumn(name, F.concat("_words", pairs)).drop("_words")


def templates(spark: SparkSession) -> DataFrame:
    """Known notices: ``family, notice``."""
    rows = [(family, form.format(name)) for family, names in NAMES.items() for name in names for form in FORMS]
    rows += [(family, text) for family, texts in OPENINGS.items() for text in texts]
    return spark.createDataFrame(rows, "family string, notice string")


def paragraphs(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id, paragraph, content``: the lines of every whole text that hold more than white space."""
    lines = docs.select(F.col(doc_id).alias("doc_id"), F.posexplode(F.split(F.col(text), "\n")).alias("paragraph", "content"))
    return lines.where(F.col("content").rlike(r"\S"))


def _passages(docs: DataFrame, text: str, doc_id: str) -> DataFrame:
    """``doc_id, row, paragraph, lines``: each line alone, and its end with the starts of one or more lines after it.

    ``row`` tells documents with equal ids apart. Joined lines end at a blank line.
    """
    lines = docs.select(F.col(doc_id).alias("doc_id"), F.monotonically_increasing_id().alias("row"), F.split(F.col(text), "\n").alias("all"))
    each = lines.select("doc_id", "row", F.posexplode(F.transform("all", lambda line, i: F.struct(
        line.alias("line"), F.transform(F.slice("all", i + 2, WRAPPED - 1), lambda x: F.substring(x, 1, REACH)).alias("after")))).alias("paragraph", "at"))
    each = each.select("doc_id", "row", "paragraph", "at.*").where(F.col("line").rlike(r"\S"))
    blank = F.array_position(F.transform("after", lambda x: x.rlike(r"\S")), False).cast("int")
    after = F.when(blank > 0, F.slice("after", 1, F.greatest(blank - 1, F.lit(0)))).otherwise(F.col("after"))
    ending = F.array(F.expr(f"right(line, {REACH})"))
    joined = F.transform(F.sequence(F.lit(1), F.size("after")), lambda n: F.concat(ending, F.slice("after", 1, n)))
    passages = F.concat(F.array(F.array("line")), F.when(F.size("after") > 0, joined).otherwise(F.array().cast("array<array<string>>")))
    return each.withColumn("after", after).select("doc_id", "row", "paragraph", F.explode(passages).alias("lines"))


def _features(content: DataFrame, buckets: int) -> DataFrame:
    hashing = HashingTF(inputCol="_grams", outputCol="features", numFeatures=buckets, binary=True)
    return hashing.transform(_with_grams(content, "content", "_grams")).drop("_grams")


class LicenseModel:
    """The classifier, its families in label order, and the probability a family needs to be believed.

    ``common`` counts the ordinary paragraphs of the training rows that hold a word of a known notice.
    """

    def __init__(self, classifier: LogisticRegressionModel, families: list[str], cutoff: float, buckets: int, common: dict[str, int]) -> None:
        self.classifier, self.families, self.cutoff, self.buckets, self.common = classifier, families, cutoff, buckets, common

    def score(self, content: DataFrame) -> DataFrame:
        """Add ``family`` and ``probability`` of the likeliest class to rows with ``content``."""
        scored = self.classifier.transform(_features(content, self.buckets))
        chances = vector_to_array("probability")
        names = F.array(*map(F.lit, self.families))
        return (scored.withColumn("chances", chances).withColumn("probability", F.array_max("chances"))
                .withColumn("family", F.element_at(names, F.array_position("chances", F.col("probability")).cast("int"))))


def train(docs: DataFrame, text: str = "text", max_docs: int = 2_000, buckets: int = 1 << 12,
          false_alarms: float = 0.001) -> LicenseModel:
    """Fit and calibrate on the templates and on paragraphs of about ``max_docs`` documents.

    The documents are chosen by a hash of their text. Paragraphs with words that notices use are left
    out of the unknown class. Half of the rest is learned from; on the other half at most a share
    ``false_alarms`` may reach the probability that a family needs.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(text).alias("text")).where("text is not null")
    share = min(1.0, max_docs / max(1, texts.count()))
    chosen = texts.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20))).withColumn("doc_id", F.xxhash64("text"))
    ordinary = paragraphs(chosen).select("content").distinct().where(~F.col("content").rlike(LICENSE_WORDS))
    ordinary = ordinary.select("content", (F.pmod(F.xxhash64("content"), F.lit(2)) == 0).alias("learn")).checkpoint()
    families = [UNKNOWN, *sorted(NAMES)]
    label = F.array_position(F.array(*map(F.lit, families)), F.col("family")).cast("double") - 1
    notices = templates(spark).select(F.col("notice").alias("content"), "family")
    # A notice may stand beside other words.
    beside = ordinary.where("learn").select(F.substring("content", 1, 60).alias("other")).orderBy(F.xxhash64("other"), "other").limit(3)
    mixed = notices.crossJoin(F.broadcast(beside)).select(F.concat_ws(" ", "other", "content").alias("content"), "family")
    examples = (notices.unionByName(mixed).withColumn("weight", F.lit(1.0))
                .unionByName(ordinary.where("learn").select("content", F.lit(UNKNOWN).alias("family"), F.lit(1.0).alias("weight"))))
    examples = _features(examples, buckets).select("features", label.alias("label"), "weight").coalesce(4).checkpoint()
    words = _with_grams(notices, "content", "grams").select(F.explode("grams").alias("word")).distinct()
    usual = _with_grams(ordinary, "content", "grams").select(F.explode(F.array_distinct("grams")).alias("word"))
    common = {r["word"]: r["count"] for r in usual.join(F.broadcast(words), "word").groupBy("word").count().collect()}
    model = LogisticRegression(maxIter=25, regParam=1e-4, family="multinomial", weightCol="weight").fit(examples)
    fitted = LicenseModel(model, families, 0.5, buckets, common)
    alarms = fitted.score(ordinary.where("not learn")).select(F.when(F.col("family") != UNKNOWN, F.col("probability")).otherwise(0.0).alias("p"))
    reached = alarms.agg(F.percentile_approx("p", 1 - false_alarms, 10_000)).first()[0]
    fitted.cutoff = max(0.5, reached or 0.0)
    return fitted


def telling_words(spark: SparkSession, common: dict[str, int], min_similarity: float) -> list[str]:
    """Words of which every text that holds a share ``min_similarity`` of some known notice has at least one.

    Such a text misses at most the rest of the notice's words and pairs, so of any more than that it has one.
    The notice's rarest are taken, and of a pair its rarer word.
    """
    found = set()
    for row in _with_grams(templates(spark), "notice", "grams").select(F.array_distinct("grams").alias("grams")).collect():  # a fixed list
        rare = sorted((min((common.get(w, 0), w) for w in gram.split(" ")) for gram in row["grams"]))
        found.update(word for _, word in rare[:len(rare) - math.ceil(min_similarity * len(rare) - 1e-9) + 1])
    return sorted(found)


def scan(docs: DataFrame, model: LicenseModel, text: str = "text", doc_id: str = "doc_id", min_similarity: float = 0.6) -> DataFrame:
    """Licence notices in whole texts: ``doc_id, paragraph, family, probability, similarity``.

    ``paragraph`` counts lines from 0; a notice wrapped over several lines has the number of its first.
    ``similarity`` is the largest share of a known notice of that family found there. Of overlapping finds
    the most similar counts, whatever its family. Null and empty texts have no notices; rows with equal ids are
    scanned separately.
    """
    believed = (F.col("family") != UNKNOWN) & (F.col("probability") >= model.cutoff)
    # Exploding keeps the believed rows; a filter would be pushed down, and repeat the scoring expressions on its way.
    hit = F.explode(F.when(believed, F.array(F.struct("content", "family", "probability")))).alias("hit")
    place = ["doc_id", "row", "paragraph", "last"]
    words = "|".join(map(re.escape, telling_words(docs.sparkSession, model.common, min_similarity)))
    telling = f"(?iu)(?<![a-z0-9])(?:{words})(?![a-z0-9])"
    content = _passages(docs.where(F.col(text).rlike(telling)), text, doc_id).where(F.array_join("lines", " ").rlike(telling)).select("doc_id", "row", "paragraph", (F.col("paragraph") + F.size("lines") - 1).alias("last"),
                                                   F.array_join("lines", " ").alias("content"))
    scored = model.score(content).select(*place, hit).select(*place, "hit.*").checkpoint()
    found = _with_grams(scored, "content", "own").drop("content").checkpoint()
    # The known notices are a fixed, short list.
    notices = _with_grams(templates(docs.sparkSession), "notice", "grams").groupBy("family").agg(F.collect_set("grams").alias("notices"))
    shares = F.transform("notices", lambda n: F.size(F.array_intersect(n, F.col("own"))) / F.size(F.array_distinct(n)))
    similar = (found.join(F.broadcast(notices), "family").withColumn("similarity", F.array_max(shares))
               .where(F.col("similarity") >= min_similarity))
    # The most similar first, then the fewest lines, then the latest start.
    similar = similar.withColumn("find", F.struct("similarity", (F.col("paragraph") - F.col("last")).alias("short"), "paragraph", "last"))
    near = Window.partitionBy("row").orderBy("paragraph").rangeBetween(1 - WRAPPED, WRAPPED - 1)
    better = F.exists("around", lambda f: (f > F.col("find")) & (f["paragraph"] <= F.col("last")) & (f["last"] >= F.col("paragraph")))
    return (similar.withColumn("around", F.collect_list("find").over(near)).where(~better)
            .select("doc_id", "paragraph", "family", "probability", "similarity"))
