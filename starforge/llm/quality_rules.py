"""Quality rules combined by weak supervision: rules vote, and their accuracies are learned from the votes."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.common import read, stored, words

MIN_WORDS = 50
MAX_REPEATED = 50  # percent of words in repeated windows
SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\x0b\x0c\r"
ROUNDS = 50

# Each rule votes good (1) or bad (0), or abstains (null) between the two or where its measure is undefined.
RULES = {
    # rule: (measure, good up to, bad from)
    "symbols": ("n_symbols / n_words", 0.02, 0.1),
    "repeated_words": ("n_repeat_words / n_words", 0.1, 0.3),
    "repeated_lines": ("n_dup_lines / (n_dup_lines + n_new_lines)", 0.1, 0.3),
    "long_words": ("word_chars / n_words", 9.0, 14.0),
    "signs": ("n_signs / word_chars", 0.08, 0.2),
}


def measures(docs: DataFrame) -> DataFrame:
    """``doc_id`` and counts over the whole text; a null text counts as an empty one.

    ``n_words``; ``word_chars``, their code points; ``n_symbols``, characters of ``#*$%&|<>``; ``n_signs``,
    characters of words that are neither letters nor digits; ``n_dup_lines``, lines with a word that equal
    an earlier line, and ``n_new_lines``, the others with a word; ``n_repeat_words``, words in windows of three
    that occur again in the text.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), words(F.col("text")).alias("w"), F.filter(
        F.split(text, "\n"), lambda line: F.length(F.ltrim(F.translate(line, WHITE_SPACE, " " * 6))) > 0).alias("lines"))
    n = F.size("w")
    windows = F.when(n > 2, F.transform(F.sequence(F.lit(0), n - 3), lambda i: F.struct(
        F.xxhash64(F.get("w", i), F.get("w", i + 1), F.get("w", i + 2)).alias("h"), i.alias("at"))))
    solid = F.length(F.translate("text", WHITE_SPACE, ""))
    rows = rows.select(
        "doc_id", n.cast("bigint").alias("n_words"), solid.cast("bigint").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        (solid - F.length(F.regexp_replace("text", r"[^\p{L}\p{N}]+", ""))).cast("bigint").alias("n_signs"),
        F.size("lines").alias("n_lines"), F.size(F.array_distinct("lines")).cast("bigint").alias("n_new_lines"),
        F.sort_array(F.coalesce(windows, F.array().cast("array<struct<h:bigint,at:int>>"))).alias("s"))
    again = F.filter("s", lambda x, i: (x["h"] == F.get("s", i - 1)["h"]) | (x["h"] == F.get("s", i + 1)["h"]))
    covered = F.array_distinct(F.flatten(F.transform(again, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2))))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_signs", "n_new_lines",
                       (F.col("n_lines") - F.col("n_new_lines")).alias("n_dup_lines"),
                       F.size(covered).cast("bigint").alias("n_repeat_words"))


def votes() -> list[Column]:
    """The vote of each rule on a row of ``measures``."""
    return [F.when(F.try_divide(*map(F.expr, measure.split(" / "))) <= good, 1)
            .when(F.try_divide(*map(F.expr, measure.split(" / "))) >= bad, 0).alias(name)
            for name, (measure, good, bad) in RULES.items()]


def learn(patterns: list[tuple[tuple[int | None, ...], int]], rounds: int = ROUNDS) -> dict[tuple[int | None, ...], float]:
    """Probability of good quality for each pattern of votes, given how often each occurs.

    Expectation-maximisation: a pattern's probability follows from how often each rule votes so on good
    and on bad texts, and these shares follow from the probabilities.  It starts from the share of good
    votes.  Good is the side that the rules' majority names.
    """
    total = sum(n for _, n in patterns)
    good = {p: (1 + 2 * sum(v == 1 for v in p)) / (2 + 2 * sum(v is not None for v in p)) for p, _ in patterns}
    for _ in range(rounds if total else 0):
        mass = [sum(n * (good[p] if side else 1 - good[p]) for p, n in patterns) for side in (0, 1)]
        log_odds = math.log((mass[1] + 1) / (mass[0] + 1))
        shares = [{vote: math.log((sum(n * good[p] for p, n in patterns if p[rule] == vote) + 1) / (mass[1] + 3))
                   - math.log((sum(n * (1 - good[p]) for p, n in patterns if p[rule] == vote) + 1) / (mass[0] + 3))
                   for vote in (None, 0, 1)} for rule in range(len(RULES))]
        good = {p: 1 / (1 + math.exp(-max(-700.0, min(700.0, log_odds + sum(s[v] for s, v in zip(shares, p))))))
                for p in good}
    return good


def judge(docs: DataFrame, min_probability: float = 0.5) -> DataFrame:
    """The counts of ``measures`` with ``base_failed``, ``probability`` and ``kept``.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated windows.  ``probability`` is
    that of good quality by the votes of all rules, whose accuracies are learned from all documents.
    Only counts of vote patterns reach the driver, 3 to the number of rules at most.  A document is kept
    if its base did not fail and good quality is likelier than ``min_probability``.
    """
    rows = stored(measures(docs), "quality-measures")
    names = list(RULES)
    voted = rows.select("*", *votes())
    patterns = [(tuple(r[:-1]), r[-1]) for r in voted.groupBy(*names).agg(F.count("*")).collect()]
    learned = docs.sparkSession.createDataFrame(
        [(*p, probability) for p, probability in learn(patterns).items()],
        ", ".join(f"{name} int" for name in names) + ", probability double")
    same = [voted[name].eqNullSafe(learned[name]) for name in names]
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return voted.join(F.broadcast(learned), same, "left").select(
        *[c for c in rows.columns if c != "n_new_lines"], failed.alias("base_failed"), "probability",
        (~failed & (F.col("probability") > min_probability)).alias("kept"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of every document, the base rules and the combined verdict of all rules."""
    return judge(read(spark, data_dir, "documents"))
