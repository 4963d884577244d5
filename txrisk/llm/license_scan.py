"""Licence scans: which known licence or notice a text holds.

Runs of words, of any length and across line breaks, are compared with licence
templates by the Dice coefficient of their word bigrams.  A run can only reach
the threshold when it has most of a template's bigrams, so only texts that have
them are looked at closely.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.llm.tables import read_documents

THRESHOLD = 0.9
#: Licence identifiers with the public wording of the notice that grants them.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or "
        'substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT '
        "NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR "
        "COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING "
        "FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
        "the above copyright notice and this permission notice appear in all copies.",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    (
        "GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
        "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    (
        "GPL-2.0-or-later",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
        "by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
)


def _plain(text: Column) -> Column:
    """The words of a text in lower case with one space around each, spelling and punctuation aside."""
    return F.concat(F.lit(" "), F.regexp_replace(F.regexp_replace(F.lower(text), "licence", "license"), r"[^\p{L}\p{N}]+", " "), F.lit(" "))


def _bigrams(plain: Column) -> Column:
    """Each word with the next one; the last word pairs with nothing."""
    words = F.filter(F.split(plain, " "), lambda w: w != "")
    return F.zip_with(words, F.slice(F.concat(words, F.array(F.lit(""))), 2, 1_000_000_000), lambda a, b: F.concat_ws(" ", a, b))


def _dice(a: Column, b: Column) -> Column:
    return 2 * F.size(F.array_intersect(a, b)) / (F.size(a) + F.size(b))


def _best_run(words: Column, template: Column) -> Column:
    """The highest coefficient of any run of ``words`` with the template.

    The best run starts with a bigram of the template that doesn't recur in it:
    without its first word, any other run is as good.  So the runs from one
    place end where its bigram comes again.
    """
    last = F.element_at(template, -1)
    marked = F.transform(
        words, lambda w: F.struct(
            w["at"].alias("at"), w["before"].alias("before"), w["again"].alias("again"), F.array_contains(template, w["bigram"]).alias("known"),
            (F.concat(F.substring_index(w["bigram"], " ", 1), F.lit(" ")) == last).alias("last"),
        ),
    )

    def from_start(start: Column, run: Column) -> Column:
        def longer(done: Column, w: Column) -> Column:
            new = w["before"] < start["at"]
            score = 2 * (done["shared"] + w["last"].cast("int")) / (done["all"] + 1 + F.size(template))
            return F.struct(
                (done["all"] + new.cast("int")).alias("all"), (done["shared"] + (new & w["known"]).cast("int")).alias("shared"), F.greatest(done["best"], score).alias("best")
            )

        nothing = F.struct(F.lit(0).alias("all"), F.lit(0).alias("shared"), F.lit(0.0).alias("best"))
        return F.aggregate(F.slice(run, start["at"], start["again"] - start["at"] + 1), nothing, longer, lambda done: done["best"])

    # The array of one element has the marks made once, not once for each start.
    return F.transform(F.array(marked), lambda run: F.array_max(F.transform(F.filter(run, lambda w: w["known"] | w["last"]), lambda start: from_start(start, run))))[0]


def license_findings(docs: DataFrame, threshold: float = THRESHOLD, templates: tuple[tuple[str, str], ...] = TEMPLATES) -> DataFrame:
    """``text_key, licenses, score``: licences found in each distinct text, and the best coefficient."""
    spark = docs.sparkSession
    known = spark.createDataFrame(list(templates), "license string, wording string").select("license", F.array_distinct(_bigrams(_plain(F.col("wording")))).alias("template"))
    # Dice >= t needs t / (2 - t) of the template's bigrams, so of any more than the rest one must occur.
    share = threshold / (2 - threshold)
    telling = set()
    for row in known.collect():  # one row per template
        spare = int(len(row.template) * (1 - share) + 1e-9)
        telling |= {f" {bigram.strip()} " for bigram in sorted(row.template, key=len, reverse=True)[: spare + 1]}
    text = F.col("text").cast("string")
    hopeful = F.exists(F.array(_plain(text)), lambda plain: reduce(or_, (plain.contains(bigram) for bigram in sorted(telling))))
    texts = docs.where(hopeful).select(F.unhex(F.sha2(text, 256)).alias("text_key"), _plain(text).alias("plain")).groupBy("text_key").agg(F.first("plain").alias("plain"))

    # Where each bigram was before and comes again tells how many distinct ones a run has.
    words = texts.select("text_key", F.posexplode(_bigrams(F.col("plain"))).alias("at", "bigram")).withColumn("at", F.col("at") + 1)
    same = Window.partitionBy("text_key", "bigram").orderBy("at")
    words = words.withColumns({"before": F.coalesce(F.lag("at").over(same), F.lit(0)), "again": F.coalesce(F.lead("at").over(same), F.lit(2**31 - 2))})
    words = words.groupBy("text_key").agg(F.sort_array(F.collect_list(F.struct("at", "bigram", "before", "again"))).alias("words"))

    # The template's last word needn't end the text, hence one less.
    enough = F.size(F.array_intersect("words.bigram", "template")) + 1 >= share * F.size("template") - 1e-9
    scored = words.join(F.broadcast(known), enough).select("text_key", F.struct("license", "template", _best_run(F.col("words"), F.col("template")).alias("score")).alias("found"))
    found = scored.where(F.col("found.score") >= threshold).groupBy("text_key").agg(F.collect_list("found").alias("found"))
    # Notices that differ in a version number are alike; the closest one counts.
    closest = F.filter("found", lambda f: ~F.exists("found", lambda g: (g["score"] > f["score"]) & (_dice(f["template"], g["template"]) >= threshold)))
    return found.select("text_key", F.array_sort(F.array_distinct(F.transform(closest, lambda f: f["license"]))).alias("licenses"), F.array_max("found.score").alias("score"))


def license_report(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, licenses, score`` of every row: the licences it names, and how close the best one is.

    Null, blank and unlicensed texts have an empty list and score 0.  Equal
    texts get equal results; rows that repeat an id are judged one by one.
    """
    keyed = docs.select("doc_id", F.unhex(F.sha2(F.col("text").cast("string"), 256)).alias("text_key"))
    return keyed.join(license_findings(docs, threshold), "text_key", "left").select(
        "doc_id", F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"), F.coalesce("score", F.lit(0.0)).alias("score")
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document is under, by its own notices."""
    return license_report(read_documents(spark, folder))
