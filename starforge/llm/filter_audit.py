"""How filters of documents overlap: what each removes, alone and behind others, in every order."""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.common import read, words

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITAL_PERCENT = 10
SYMBOLS = r"[#$%&*|]"


def text_failures(text: Column) -> dict[str, Column]:
    """Whether a text has too few words (A), repeats too many (B), has too many capitals (C) or any symbol (D)."""
    text = F.coalesce(text, F.lit(""))
    found = words(text)
    capitals = F.length(text) - F.length(F.translate(text, CAPITALS, ""))
    return {"A": F.size(found) < MIN_WORDS,
            "B": 100 * F.size(F.array_distinct(found)) < MIN_DISTINCT_PERCENT * F.size(found),
            "C": 100 * capitals.cast("bigint") > MAX_CAPITAL_PERCENT * F.length(text),
            "D": text.rlike(SYMBOLS)}


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part`` (the language), ``mask`` of failed filters and the number of such documents, in ``n``, ``good`` and ``toxic``.

    The filters are those of ``text_failures``, in that order from the lowest bit, and one for copies (E), which
    fails every document whose text one with a smaller doc_id has.  Rows without doc_id come last; of rows
    equal in doc_id and text one counts as the first.  Copies are counted before they are shuffled, so the size
    of their group doesn't matter.  Null texts are empty, null languages ''.  ``labels`` may lack documents.
    """
    checks = text_failures(F.col("text")).values()
    mask = sum((check.cast("int") * (1 << bit) for bit, check in enumerate(checks)), F.lit(0))
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    marks = labels.groupBy("doc_id").agg(*[F.max(F.coalesce(F.col(c) == 1, F.lit(False)).cast("int")).alias(mark)
                                           for c, mark in (("quality", "good"), ("toxic", "toxic"))])
    seen = (docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), mask.alias("mask"), digest.alias("digest"))
            .join(marks, "doc_id", "left").na.fill(0, ["good", "toxic"])
            .groupBy("digest", "mask", "part", "good", "toxic")
            .agg(F.count("*").alias("n"), F.min("doc_id").alias("id")))
    place = F.struct(F.col("id").isNull(), "id", "part", "good", "toxic")
    first = (place == F.min(place).over(Window.partitionBy("digest"))).cast("int")
    copies = 1 << len(checks)
    split = F.array(F.struct("mask", first.alias("n")),
                    F.struct((F.col("mask") + copies).alias("mask"), (F.col("n") - first).alias("n")))
    return (seen.select("part", "good", "toxic", split.alias("split")).select("part", "good", "toxic", F.inline("split"))
            .groupBy("part", "mask").agg(F.sum("n").alias("n"), *[F.sum(F.col(c) * F.col("n")).alias(c) for c in ("good", "toxic")]))


def survivors(masks: np.ndarray, counts: np.ndarray, filters: int) -> np.ndarray:
    """For every set of filters, by its mask, the ``counts`` (a row for each of ``masks``) that pass all of them.

    Sets are visited in Gray-code order, so each differs from the one before by one filter, and only cells
    whose number of active failures leaves or reaches zero change the running sum.
    """
    failures, active, running = np.zeros(len(masks), int), 0, counts.sum(axis=0)
    passed = np.zeros((1 << filters, counts.shape[1]), np.int64)
    passed[0] = running
    for i in range(1, 1 << filters):
        toggled = i & -i
        active ^= toggled
        hit = (masks & toggled) > 0
        if active & toggled:
            running = running - counts[hit & (failures == 0)].sum(axis=0)
            failures += hit
        else:
            failures -= hit
            running = running + counts[hit & (failures == 0)].sum(axis=0)
        passed[active] = running
    return passed


def interactions(cells: DataFrame, filters: str) -> DataFrame:
    """What each filter removes from each ``part`` at each step of every order of the ``filters``, named by a letter.

    ``cells`` has ``part``, ``mask``, ``n``, ``good`` and ``toxic`` as ``failure_cells`` returns them, so a part has one row
    for each combination of failures at most.  ``kept`` is left after the step and ``removed`` goes in it;
    ``redundant`` fails this filter too but went before; ``unique_fails`` fails no other filter; ``good_lost`` and
    ``toxic_lost`` are the removed of these labels; ``shapley`` is what the filter removes in all orders together.
    """
    everything = (1 << len(filters)) - 1
    orders = [("".join(filters[b] for b in order), order) for order in itertools.permutations(range(len(filters)))]

    def steps(part: pd.DataFrame) -> pd.DataFrame:
        passed = survivors(part["mask"].to_numpy(), part[["n", "good", "toxic"]].to_numpy(), len(filters))
        rows, together = [], np.zeros(len(filters), np.int64)
        for name, order in orders:
            active = 0
            for step, bit in enumerate(order, 1):
                removed, good, toxic = (passed[active] - passed[active | 1 << bit]).tolist()
                active |= 1 << bit
                together[bit] += removed
                alone = passed[0, 0] - passed[1 << bit, 0]
                unique = passed[everything ^ 1 << bit, 0] - passed[everything, 0]
                rows.append((part["part"].iloc[0], name, step, passed[active, 0], removed, alone - removed, unique, good, toxic, bit))
        *columns, bits = zip(*rows)
        return pd.DataFrame(dict(enumerate([*columns, together[list(bits)]])))

    return cells.groupBy("part").applyInPandas(
        steps, "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
               "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint")


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interactions of the five filters over all documents, by language."""
    cells = failure_cells(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
    return interactions(cells, "ABCDE")
