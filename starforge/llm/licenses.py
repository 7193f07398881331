"""Licence notices in documents: a trained paragraph classifier whose finds are compared with templates."""

from __future__ import annotations

from collections import Counter

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.common import read

MIN_PROBABILITY = 0.7
MIN_SIMILARITY = 0.8
UNKNOWN = "unknown"
ORDINARY_TEXTS = 200  # documents whose lines, without words on licences, show the classifier what isn't a notice
WRAPPED_WIDTH = 160  # characters of the longest line that counts as wrapped

# Names of public licences, by family.
NAMES = {
    "Apache": ["Apache License", "Apache License, Version 2.0", "Apache 2.0", "Apache-2.0", "Apache Software License"],
    "MIT": ["MIT", "MIT License", "MIT Licence", "Expat License", "X11 License"],
    "BSD": ["BSD", "BSD License", "BSD 3-Clause License", "BSD-3-Clause", "BSD-2-Clause", "New BSD License", "Simplified BSD License"],
    "GPL": ["GPL", "GPLv2", "GNU GPL", "GPL-3.0-or-later", "GNU General Public License", "GNU General Public License, version 3"],
    "LGPL": ["LGPL", "LGPLv3", "GNU LGPL", "LGPL-2.1-only", "GNU Lesser General Public License", "GNU Library General Public License"],
    "AGPL": ["AGPL", "AGPLv3", "GNU AGPL", "AGPL-3.0-only", "GNU Affero General Public License"],
    "MPL": ["MPL", "MPL-2.0", "Mozilla Public License", "Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0"],
    "EPL": ["EPL-2.0", "Eclipse Public License", "Eclipse Public License, v. 2.0"],
    "ISC": ["ISC", "ISC License"],
    "Boost": ["BSL-1.0", "Boost Software License", "Boost Software License, Version 1.0"],
    "CC-BY": ["CC BY 4.0", "CC-BY", "Creative Commons Attribution 4.0 International License", "Creative Commons Attribution License"],
    "CC-BY-SA": ["CC BY-SA 4.0", "CC-BY-SA", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC": ["CC BY-NC 4.0", "CC-BY-NC", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "Public domain": ["CC0", "CC0-1.0", "Unlicense", "Creative Commons Zero License"],
}

# Short notices that name a licence; the classifier learns from the first and is calibrated on the others.
NOTICES = ["Licensed under {}", "License: {}", "Released under the {}", "{} licensed", "SPDX-License-Identifier: {}",
           "This work is licensed under a {}", "Distributed under the terms of the {}"]
OTHER_NOTICES = ["This project is {} licensed", "Available under {}", "Subject to the terms of the {}", "Published under the {}"]

# Names that no licence has, in notices that must stay unknown.
NO_LICENSES = ["Harbour Reading License", "Green River License", "Quiet Garden Licence, version 7"]

# Characteristic paragraphs of licence texts.
PARAGRAPHS = {
    "Apache": [
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied",
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    ],
    "GPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "You should have received a copy of the GNU General Public License along with this program",
    ],
    "LGPL": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    ],
    "AGPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    ],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "EPL": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License"],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ],
    "Boost": [
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license to use, reproduce, display, distribute, execute, and transmit the Software",
    ],
    "Public domain": [
        "This is free and unencumbered software released into the public domain",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
    ],
}

TEMPLATES = {family: PARAGRAPHS.get(family, []) + [notice.format(name) for notice in NOTICES + OTHER_NOTICES for name in names]
             for family, names in NAMES.items()}
LONGEST = max(len(text) for texts in TEMPLATES.values() for text in texts)
MOST_LINES = max(len(text.split()) for texts in TEMPLATES.values() for text in texts)  # over which a template can be wrapped

# Sentences that use the words of licences without granting one.
OTHERS = [
    "The driver was asked to show a valid license and proof of insurance",
    "Fishing without a license is not permitted in this river",
    "The restaurant lost its license to sell alcohol last year",
    "The company reported higher revenue from software license fees",
    "A general practitioner must be licensed under the law of the state",
    "The general public was free to visit the work of the artist",
    "Free software and open source code are discussed in the next chapter",
    "The warranty covers parts and labor for two years",
    "Copyright law protects the work of an author for many years",
    "The film was released under the title of the original book",
    "The commission granted permission to build on the site free of charge",
    "Public license plates were redistributed to the counties",
    "The foundation published a list of conditions for the grant",
    "A version of this article was published in the general edition",
    "The Apache helicopter was released to the public in this version",
    "Students at MIT were licensed to operate the reactor",
    "Creative commons rooms are open to all residents of the house",
    "The source of the river is subject to dispute",
    "Attribution of the painting to the master remains uncertain",
    "No person may modify the building without a copy of the permit",
]

# Words so common that alone or together they tell nothing.
COMMON = ["a", "above", "all", "along", "an", "and", "any", "are", "as", "at", "be", "by", "for", "form", "free", "from",
          "have", "in", "is", "it", "its", "may", "must", "no", "not", "of", "on", "or", "s", "shall", "should", "that", "the",
          "their", "this", "to", "under", "v", "was", "were", "with", "without", "you", "your"]


def terms(text: Column) -> Column:
    """Distinct words and pairs of neighbouring words of a text, without digits and signs."""
    split = F.array_remove(F.split(F.lower(text), "[^a-z]+"), "")
    pairs = F.transform(F.array(split), lambda w: F.zip_with(
        F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))), F.slice(w, 2, F.size(w)), lambda a, b: F.concat(a, F.lit(" "), b)))
    return F.array_distinct(F.concat(split, F.flatten(pairs)))


def _telling(found: Column) -> Column:
    return F.filter(found, lambda term: ~F.forall(F.split(term, " "), lambda w: w.isin(COMMON)))


def _examples(spark: SparkSession, notices: list[str], parts: list[tuple[float, float]]) -> DataFrame:
    """Labelled terms of ``notices`` with all names, and of parts of all paragraphs and other sentences; label 0 is the unknown class."""
    rows = [(0.0, notice.format(name)) for notice in notices for name in NO_LICENSES]
    for label, family in enumerate(NAMES, 1):
        rows += [(float(label), notice.format(name)) for notice in notices for name in NAMES[family]]
    for label, texts in enumerate([OTHERS, *(PARAGRAPHS.get(family, []) for family in NAMES)]):
        for words in map(str.split, texts):
            rows += [(float(label), " ".join(words[int(a * len(words)):max(int(b * len(words)), 1)])) for a, b in parts]
    examples = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id bigint, label double, text string").coalesce(1)
    return examples.select("id", "label", _telling(terms(F.col("text"))).alias("terms"))


def _ordinary(docs: DataFrame) -> DataFrame:
    """Terms of the lines without words on licences, as the unknown class, of up to ``ORDINARY_TEXTS`` documents chosen by hash."""
    some = docs.where(F.length("text") > 0).select("text").orderBy(F.xxhash64("text")).limit(ORDINARY_TEXTS)
    lines = some.select(F.explode(F.split("text", "\n")).alias("text")).where(~F.col("text").rlike("(?i)licen|copyright|permission|spdx"))
    return lines.select((-1 - F.monotonically_increasing_id()).alias("id"), F.lit(0.0).alias("label"), _telling(terms(F.col("text"))).alias("terms"))


def score(found: DataFrame, keys: list[str], table: DataFrame, intercepts: list[float]) -> DataFrame:
    """``keys``, the likeliest ``family`` (its number, from 1), its ``margin`` over the unknown class and the
    known ``terms``, for every group of ``found`` (``keys``, ``term``) that has a term of the table."""
    classes = range(len(intercepts))
    sums = found.join(F.broadcast(table), "term").groupBy(*keys).agg(
        F.collect_list("term").alias("terms"), *[F.sum(F.get("weights", F.lit(k))).alias(f"class_{k}") for k in classes])
    logits = F.array(*[F.col(f"class_{k}") + intercepts[k] for k in classes[1:]])
    best = F.array_max("logits")
    return sums.withColumn("logits", logits).select(
        *keys, "terms", F.array_position("logits", best).cast("int").alias("family"),
        (best - F.col("class_0") - intercepts[0]).alias("margin"))


def train(docs: DataFrame) -> tuple[DataFrame, list[float], tuple[float, float]]:
    """The classifier: a table of terms with their weight for each class, the classes' intercepts, and the
    slope and offset that turn a margin into log odds.

    Sparse logistic regression over binary terms, fitted to short notices with all names of licences, to
    characteristic paragraphs, to sentences that only sound alike and to ordinary lines of ``docs``.  Only terms
    of the notices, paragraphs and sentences count, a few thousand at most.  A second regression calibrates
    the margin between the best family and the unknown class on notices that the first hasn't seen, some of
    which name no licence.
    """
    spark = docs.sparkSession
    seen = _examples(spark, NOTICES, [(0, 1), (0, 1), (0, 0.6)]).cache()
    counter = CountVectorizer(inputCol="terms", outputCol="features", binary=True, minDF=1.0).fit(seen)
    model = LogisticRegression(family="multinomial", regParam=0.002, elasticNetParam=0.1, maxIter=60).fit(
        counter.transform(seen.unionByName(_ordinary(docs))))
    weights = model.coefficientMatrix.toArray().T.tolist()
    intercepts = model.interceptVector.toArray().tolist()
    table = spark.createDataFrame(list(zip(counter.vocabulary, weights)), "term string, weights array<double>").coalesce(1)
    seen.unpersist()
    other = _examples(spark, OTHER_NOTICES, [(0.2, 1), (0, 0.8)]).select("id", "label", F.explode("terms").alias("term"))
    right = (F.col("family") == F.col("label")).cast("double").alias("label")
    margins = score(other, ["id", "label"], table, intercepts).select("margin", right).coalesce(1)
    fitted = LogisticRegression(regParam=0.01).fit(
        VectorAssembler(inputCols=["margin"], outputCol="features").transform(margins))
    return table, intercepts, (float(fitted.coefficients[0]), float(fitted.intercept))


def _hints(templates: list[list[str]], min_similarity: float) -> list[str]:
    """A few words of which every text with that share of a template's terms has at least one."""
    hints: set[str] = set()

    def rest(template: list[str]) -> list[str]:
        return [term for term in template if hints.isdisjoint(term.split())]

    while open_ := [left for t in templates if (left := rest(t)) and len(left) >= min_similarity * len(t)]:
        hints.add(Counter(w for left in open_ for term in left for w in term.split() if w not in COMMON).most_common(1)[0][0])
    return sorted(hints)


def _passages(text: Column, hints: list[str]) -> Column:
    """Every line of a text, and in texts with a hint also the runs of wrapped lines, as structs of the
    first line's number (``paragraph``), the ``last`` one's and the ``line`` or lines."""
    hinted = F.lit(False)
    for hint in hints:
        hinted = hinted | F.contains(F.lower(text), F.lit(hint))
    longest = F.when(hinted, MOST_LINES).otherwise(1)

    def from_line(lines: Column, most: Column, i: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(1), F.least(most, F.size(lines) - i)), lambda n: F.struct(
            i.alias("paragraph"), (i + n - 1).alias("last"), F.slice(lines, i + 1, n).alias("lines")))
        # a template can't reach beyond both ends of what is longer than it
        inner = lambda r: F.length(F.array_join(F.slice(r.lines, 2, F.greatest(F.size(r.lines) - 2, F.lit(0))), " "))
        return F.filter(runs, lambda r: (F.size(r.lines) == 1) | (
            (inner(r) <= LONGEST) & F.forall(r.lines, lambda x: F.length(x) <= WRAPPED_WIDTH)))

    # an array of one text, so that it is searched and split once and not for every line
    once = F.array(F.struct(F.split(text, "\n").alias("lines"), longest.alias("most")))
    found = F.transform(once, lambda t: F.flatten(F.transform(t.lines, lambda _, i: from_line(t.lines, t.most, i))))
    return F.transform(F.flatten(found), lambda r: F.struct(r.paragraph.alias("paragraph"), r["last"].alias("last"),
                                                            F.array_join(r.lines, " ").alias("line")))


def _notices(finds: DataFrame) -> DataFrame:
    """Of finds of a ``family`` that share lines only the shortest, and of those the first; unknown lines only
    outside all others."""
    in_family = Window.partitionBy("row", "family").orderBy("last", F.desc("paragraph"))
    within = F.max("paragraph").over(in_family.rowsBetween(Window.unboundedPreceding, -1))
    shortest = finds.withColumn("within", within).where(F.col("within").isNull() | (F.col("within") < F.col("paragraph")))
    known_to = F.max(F.when(F.col("family") != UNKNOWN, F.col("last"))).over(
        Window.partitionBy("row").orderBy("paragraph").rangeBetween(Window.unboundedPreceding, 0))
    before = F.when(F.col("family") == UNKNOWN, known_to).otherwise(F.lag("last").over(in_family))
    return shortest.withColumn("before", before).where(F.col("before").isNull() | (F.col("before") < F.col("paragraph")))


def scan(docs: DataFrame, min_probability: float = MIN_PROBABILITY, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Paragraphs that look like a licence notice: ``doc_id``, ``paragraph``, ``family``, ``probability``, ``similarity``.

    A paragraph is a line of ``text``, counted from 0, or a run of lines over which a notice is wrapped,
    named by its first.  ``probability`` is that of the likeliest family against the unknown class;
    paragraphs below ``min_probability`` are not returned.  ``similarity`` is the largest share of a template's
    words and word pairs that the paragraph has, among the family's templates; below ``min_similarity`` the
    find isn't confirmed and ``family`` is ``unknown``.  Runs of lines are returned only if confirmed.  Repeated
    rows are scanned each on their own; null and empty texts have no paragraphs.
    """
    spark = docs.sparkSession
    table, intercepts, (slope, offset) = train(docs)
    names = list(TEMPLATES)
    templates = spark.createDataFrame([(k + 1, name, text) for k, name in enumerate(names) for text in TEMPLATES[name]],
                                      "family int, name string, text string").coalesce(1)
    templates = templates.select("family", "name", _telling(terms(F.col("text"))).alias("of_template"))
    hints = _hints([r.of_template for r in templates.collect()], min_similarity)
    keys = ["doc_id", "row", "paragraph", "last"]
    rows = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))  # before lines are taken apart
    lines = rows.select("doc_id", "row", F.inline(_passages(F.col("text"), hints)))
    found = lines.select(*keys, F.explode(terms(F.col("line"))).alias("term"))
    scored = score(found, keys, table, intercepts)
    probability = 1 / (1 + F.exp(-(F.col("margin") * slope + offset)))
    likely = scored.withColumn("probability", probability).where(F.col("probability") >= min_probability)
    shared = F.size(F.array_intersect("terms", "of_template")) / F.size("of_template")
    finds = (likely.join(F.broadcast(templates), "family")
             .groupBy(*keys, "name", "probability").agg(F.max(shared).alias("similarity"))
             .withColumn("family", F.when(F.col("similarity") >= min_similarity, F.col("name")).otherwise(UNKNOWN))
             .where((F.col("family") != UNKNOWN) | (F.col("paragraph") == F.col("last"))))
    return _notices(finds).select("doc_id", "paragraph", "family", "probability", "similarity")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return scan(read(spark, data_dir, "documents"))
