"""Quality selection by importance resampling against documents of known quality."""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from starforge.llm.common import read, stored, text_batches

BUCKETS = 1 << 12
TARGET_ROWS = 20_000  # labelled documents of good quality that stand for the target, at most
HELD_OUT_PART = 5  # one good document in so many is kept from the target, to see what such documents weigh
MISSED = 0.001  # share of those that may weigh too little to be kept
SMOOTHING = 1.0
SEED = 11
TOKEN = re.compile(rb"[0-9a-z_\x80-\xff]+|[^0-9a-z_\x80-\xff\s]+")


def ngrams(text: bytes) -> np.ndarray:
    """Buckets of a text's tokens (runs of letters and digits, runs of other signs) and token pairs."""
    tokens = TOKEN.findall(text.lower())
    one = np.fromiter(map(zlib.crc32, tokens), np.uint32, len(tokens))
    two = one[:-1] * np.uint32(0x9E3779B1) + one[1:]
    return np.concatenate([one, two ^ two >> np.uint32(15)]) % np.uint32(BUCKETS)


def good_ids(labels: DataFrame) -> DataFrame:
    """Ids of documents labelled as good, and whether they are held out from the target."""
    good = labels.where((F.col("quality") == 1) & F.col("doc_id").isNotNull()).select("doc_id").distinct()
    return good.withColumn("held_out", F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT_PART)) == 0)


def fit(docs: DataFrame, labels: DataFrame, rows: int = TARGET_ROWS) -> np.ndarray | None:
    """Log ratio of each bucket's probability in the target to that in all documents.

    The raw model counts every whole text; the target model those of up to ``rows`` documents labelled as
    good and not held out, drawn by hash.  None if no text belongs to the target.
    """
    ids = good_ids(labels).where(~F.col("held_out")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    ids = ids.select("doc_id", F.lit(True).alias("target"))
    texts = docs.select("doc_id", F.col("text").cast("binary")).dropna().join(F.broadcast(ids), "doc_id", "left")

    def counted(batches):
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in text_batches(batches):
            for text, target in zip(batch.column("text").to_pylist(), batch.column("target").to_pylist()):
                n = np.bincount(ngrams(text), minlength=BUCKETS)
                counts[0] += n
                if target:
                    counts[1] += n
        at = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[0, at]), pa.array(counts[1, at])],
                                         names=["bucket", "raw", "target"])

    sums = (texts.select("text", "target").mapInArrow(counted, "bucket bigint, raw bigint, target bigint")
            .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toArrow())
    if not sum(sums["target"].to_pylist()):
        return None
    model = np.full((2, BUCKETS), SMOOTHING)
    model[:, sums["bucket"].to_numpy()] += [sums["raw"].to_numpy(), sums["target"].to_numpy()]
    model = np.log(model / model.sum(axis=1, keepdims=True))
    return model[1] - model[0]


def weigh(docs: DataFrame, model: np.ndarray, weight: str = "log_weight") -> DataFrame:
    """``docs`` with the log importance weight of each whole text; 0 for a null or empty one."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    rest = docs.drop(weight)
    columns = rest.columns

    def weighed(batches):
        for batch in text_batches(batches):
            found = [float(sent.value[ngrams(t or b"")].sum()) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())], names=[*columns, weight])

    return rest.mapInArrow(
        weighed, StructType([*rest.schema.fields, StructField(weight, DoubleType())]))


def with_noise(seed: int = SEED, weight: str = "log_weight") -> Column:
    """The log weight in column ``weight`` plus Gumbel noise that depends on doc_id and ``seed`` alone.

    The k largest of these are a sample of size k without replacement, drawn with the weights' odds.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) + 0.5) / float(1 << 52)
    return F.col(weight) - F.log(-F.log(uniform))


def kth_largest(values: DataFrame, column: str, k: int) -> float:
    """Exactly the k-th largest value.  Every pass leaves about a hundredth of the rows to look at."""
    n = values.count()
    while n > 100_000:
        at = 1 - k / n
        low, high = values.approxQuantile(column, [max(at - 0.004, 0.0), min(at + 0.004, 1.0)], 0.001)
        if low == high:
            return low
        k -= values.where(F.col(column) > high).count()
        values = values.where(F.col(column).between(low, high))
        n = values.count()
    return values.select(column).orderBy(F.desc(column)).limit(k).agg(F.min(column)).first()[0]


def resample(docs: DataFrame, labels: DataFrame, seed: int = SEED) -> tuple[np.ndarray | None, float]:
    """The weights' model, and the noisy log weight from which on documents belong to the sample.

    The sample is as large as the number of documents that weigh no less than good ones do: all but
    ``MISSED`` of the held-out good documents, or of all good ones if none is held out.  The fewer
    these are, the less they show how little a good one can weigh, and the further below them the limit lies:
    as far as their median lies above it for a handful, no distance for a multitude.
    """
    model = fit(docs, labels)
    if model is None:
        return None, 0.0
    weights = stored(weigh(docs.select("doc_id", "text"), model).select("doc_id", "log_weight", with_noise(seed).alias("key")),
                     "importance-weights")
    good = weights.join(good_ids(labels), "doc_id").groupBy("held_out").agg(
        F.percentile_approx("log_weight", [MISSED, 0.5], 100_000).alias("at"), F.count("*").alias("n")).orderBy(F.desc("held_out")).first()
    least, median = good["at"]
    least -= (median - least) / (1 + MISSED * good["n"])
    k = weights.where(F.col("log_weight") >= least).count()
    return model, kth_largest(weights, "key", k)


def judged(docs: DataFrame, labels: DataFrame, seed: int = SEED) -> DataFrame:
    """``docs`` with ``log_weight`` and ``kept``, whether the document is in the sample.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good).  Without a labelled good document all weigh 0
    and are kept.  A null or empty text weighs 0.  Repeated rows share their fate, as do all rows of
    equal weight without doc_id, so ties at the edge can make the sample larger.
    """
    model, least = resample(docs, labels, seed)
    if model is None:
        return docs.withColumn("log_weight", F.lit(0.0)).withColumn("kept", F.lit(True))
    return weigh(docs, model).withColumn("kept", with_noise(seed) >= least)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance weight of every document, and whether it is kept for resembling good ones."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return judged(docs, read(spark, data_dir, "labels")).drop("text")


def resembling_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that importance resampling keeps, as ``judged`` tells."""
    model, least = resample(docs, labels)
    if model is None:
        return docs
    return weigh(docs, model, "__weight").where(with_noise(weight="__weight") >= least).select(docs.columns)
