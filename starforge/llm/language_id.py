"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from starforge.llm.common import read, text_batches

BUCKETS = 1 << 15
LONGEST = 3  # characters of the longest n-gram
SLICE = 1 << 20  # characters counted at once
SMOOTHING = 0.5
UNKNOWN = "und"
DEVIATIONS = 4  # from the mean likeness of texts in a known language; nearer ones count as such texts
ENOUGH = 10  # texts that tell how much their likeness varies
HELD_OUT_PART = 5  # one document in so many is kept from training


def ngram_counts_of(text: str) -> np.ndarray:
    """How often a text has character 1- to 3-grams of each bucket, in lower case, a space before and behind it.

    Long texts are counted slice by slice, so memory doesn't grow with their n-grams.
    """
    text, counts = f" {text.lower()} ", np.zeros(BUCKETS, np.int64)
    for start in range(0, len(text), SLICE):
        points = np.frombuffer(text[start:start + SLICE + LONGEST - 1].encode("utf-32-le", "replace"), np.uint32)
        key = np.zeros(len(points), np.uint32)
        for n in range(1, LONGEST + 1):
            key = (key[:len(points) - n + 1] ^ points[n - 1:]) * np.uint32(0x9E3779B1)
            own = key[:SLICE]  # n-grams that start beyond it belong to the next slice
            counts += np.bincount((own ^ own >> np.uint32(15)) % np.uint32(BUCKETS), minlength=BUCKETS)
    return counts


def ngram_counts(docs: DataFrame, label: str) -> DataFrame:
    """``label``, ``bucket`` and ``n``: how often the labelled texts have n-grams of each bucket, in parts
    to be summed.  Rows with a null label or text are left out."""
    def counted(batches):
        counts: dict[str, np.ndarray] = {}
        for batch in text_batches(batches):
            for name, text in zip(batch.column("label").to_pylist(), batch.column("text").to_pylist()):
                counts[name] = counts.get(name, 0) + ngram_counts_of(text)
        for name, n in counts.items():
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(n[at])],
                                             names=["label", "bucket", "n"])

    rows = docs.select(F.col(label).alias("label"), "text").dropna()
    return rows.mapInArrow(counted, "label string, bucket bigint, n bigint")


def fit(docs: DataFrame, label: str = "lang") -> tuple[list[str], np.ndarray]:
    """The languages in ``label`` and the log probability of each bucket in each of them.

    Counts cover all labelled rows.  The driver gets their sums: as many numbers as there are languages
    times buckets.
    """
    sums = ngram_counts(docs, label).groupBy("label", "bucket").agg(F.sum("n").alias("n")).toArrow()
    names, which = np.unique(np.array(sums["label"].to_pylist(), object).astype(str), return_inverse=True)
    counts = np.full((BUCKETS, len(names)), SMOOTHING)
    counts[sums["bucket"].to_numpy(), which] += sums["n"].to_numpy()
    return names.tolist(), np.log(counts / counts.sum(axis=0)).astype(np.float32)


def evidence(texts: list[str | None], matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log likelihood of each text's n-grams in each language, and how many n-grams it has.

    The batch is one sparse matrix of counts, texts by the buckets that they have, times that of the
    languages.  Texts that are null or lack letters have no n-grams.
    """
    buckets, counts = [], []
    for text in texts:
        has_letter = next(filter(str.isalpha, text or ""), None) is not None
        n = ngram_counts_of(text) if has_letter else np.empty(0, np.int64)
        buckets.append(np.flatnonzero(n))
        counts.append(n[buckets[-1]])
    sizes = np.array([len(b) for b in buckets], np.int64)
    found, total = np.zeros((len(texts), matrix.shape[1])), np.array([c.sum() for c in counts], np.int64)
    if sizes.any():
        terms = matrix[np.concatenate(buckets)] * np.concatenate(counts)[:, None]
        starts = np.cumsum(sizes) - sizes
        found[sizes > 0] = np.add.reduceat(terms, starts[sizes > 0], axis=0, dtype=np.float64)
    return found, total


def predict(docs: DataFrame, model: tuple[list[str], np.ndarray], lang: str = "lang_pred",
            score: str = "score", likeness: str | None = None) -> DataFrame:
    """``docs`` with the likeliest language of each whole text and its probability.

    Languages are equally likely beforehand.  n-grams of a text overlap, so the evidence of ``LONGEST``
    of them counts as that of one.  ``und`` with score 0 stands for a null text, one without letters,
    and for every text if the model knows no language.  With ``likeness`` that column gets the mean log
    likelihood of the n-grams in that language, null for ``und``; it tells texts of other languages and
    gibberish apart, which the probability can't.  Columns with the new names are replaced.
    """
    names, matrix = model
    sent = docs.sparkSession.sparkContext.broadcast(matrix)
    new = [StructField(lang, StringType()), StructField(score, DoubleType())]
    new += [StructField(likeness, DoubleType())] if likeness else []
    rest = docs.drop(*[f.name for f in new])
    columns = rest.columns

    def scored(batches):
        for batch in text_batches(batches):
            texts = batch.column("text").to_pylist()
            found, total = evidence(texts, sent.value) if names else (np.zeros((len(texts), 1)), np.zeros(len(texts), np.int64))
            best, known = found.argmax(axis=1), total > 0
            top = found[np.arange(len(texts)), best]
            share = np.where(known, 1 / np.exp((found - top[:, None]) / LONGEST).sum(axis=1), 0.0)
            added = [pa.array([names[b] if k else UNKNOWN for b, k in zip(best, known)], pa.string()), pa.array(share),
                     pa.array(top / np.maximum(total, 1), mask=~known)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added[:len(new)]], names=[*columns, *[f.name for f in new]])

    return rest.mapInArrow(scored, StructType([*rest.schema.fields, *new]))


def held_out() -> Column:
    """Whether a document is kept from training, decided by its doc_id (a null id counts as empty text)."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % HELD_OUT_PART == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, by a model fitted to four fifths of the labelled ones."""
    docs = read(spark, data_dir, "documents")
    model = fit(docs.where(~held_out()))
    return predict(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")


def in_known_language(docs: DataFrame) -> DataFrame:
    """Documents whose text is in one language that documents name, and in the one that they name themselves, if any.

    The model is fitted to the named languages.  Documents without text or letters go, and so do those whose
    text is likelier in another language than the named one, and gibberish, mixtures and other languages: texts
    whose n-grams lie ``DEVIATIONS`` standard deviations below the mean likeness of documents that name their
    language and were kept from training.  If no document names its language, all stay.
    """
    model = fit(docs.where(~held_out()))
    if not model[0]:
        return docs
    known = predict(docs.where(held_out() & F.col("lang").isNotNull()).select("text"), model, likeness="likeness")
    lowest = F.when(F.count("likeness") >= ENOUGH, F.avg("likeness") - DEVIATIONS * F.stddev("likeness"))
    limit = known.agg(F.coalesce(lowest, F.lit(float("-inf")))).first()[0]
    as_named = F.col("lang").isNull() | ~F.col("lang").isin(model[0]) | (F.col("lang") == F.col("__lang"))
    return predict(docs, model, "__lang", "__score", "__likeness").where(as_named & (F.col("__likeness") >= limit)).select(docs.columns)
