"""Near-duplicate embeddings by spherical-cap filters."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.common import pack_runs, read, stored
from starforge.llm.components import connected_components, spanning_links

MIN_COSINE = 0.95
CAPS = 24  # filters that a vector exceeds, on average
LEAST_CAPS = 16  # ... and at least
PER_CAP = 256  # unrelated vectors that share a filter, on average
RECALL = 0.999  # of pairs just similar enough
PROBES = 2000  # pairs on which that is measured, half of them with vectors of the table
BLOCK = 2 * PER_CAP  # vectors compared at once: all of an ordinary filter
SEED = 5


@functools.lru_cache(8)
def _code(dims: int, words: int) -> tuple[np.ndarray, np.ndarray, float, np.ndarray]:
    """Two codes of ``words`` random directions, one for each half of the dimensions, the least sum of
    products at which a vector exceeds one of their ``words`` squared combinations, and a random rotation.

    The rotation comes before the split: it spreads what vectors hold in few dimensions over both halves.
    """
    draw = np.random.default_rng([SEED, dims])
    half = (dims + 1) // 2
    rotation = np.linalg.qr(np.random.default_rng([SEED, dims, 2]).standard_normal((dims, dims)))[0]
    codes = [draw.standard_normal((words, n)) for n in (half, dims - half)]
    codes = [c / np.maximum(np.linalg.norm(c, axis=1, keepdims=True), 1e-300) for c in codes]
    probes = draw.standard_normal((400, dims))
    probes /= np.linalg.norm(probes, axis=1, keepdims=True)
    one, two = probes[:, :half] @ codes[0].T, probes[:, half:] @ codes[1].T
    if words > 500:  # combinations of a sample of each code's words tell the threshold as well
        one, two = one[:, :500], two[:, :500]
    sums = (one[:, :, None] + two[:, None, :]).reshape(-1)
    share = min(1.0, CAPS / words ** 2)
    return *codes, float(np.quantile(sums, 1 - share)), rotation


def decode_caps(vectors: np.ndarray, words: int) -> list[np.ndarray]:
    """Sorted numbers of the filters that each unit vector exceeds.

    A filter is a pair of words, one from each half's code.  For every word of one half, those of the other
    that suffice are a prefix of its sorted products, so combinations that fail are never formed.  A vector
    that exceeds fewer than ``LEAST_CAPS`` filters takes its best ones instead.
    """
    one, two, least, rotation = _code(vectors.shape[1], words)
    half, found, vectors = one.shape[1], [], vectors @ rotation
    ones, twos = vectors[:, :half] @ one.T, vectors[:, half:] @ two.T
    for x, y in zip(ones, twos):
        order = np.argsort(-y)
        falling = -y[order]
        enough = np.searchsorted(falling, x - least, "right")
        if enough.sum() < LEAST_CAPS:
            top = min(LEAST_CAPS, words)
            best, a, b = np.argsort(-x)[:top], *np.divmod(np.arange(top * top), top)
            pick = np.argsort(-(x[best[a]] - falling[b]))[:LEAST_CAPS]
            found.append(np.sort(best[a[pick]] * words + order[b[pick]]))
            continue
        a = np.repeat(np.arange(words), enough)
        b = np.arange(len(a)) - np.repeat(np.cumsum(enough) - enough, enough)
        found.append(np.sort(a * words + order[b]))
    return found


def code_words(sample: np.ndarray, vectors: int, min_cosine: float) -> int:
    """Words of each half's code: enough for ``PER_CAP`` vectors a filter, but no more than leave the
    filters so wide that a share of ``RECALL`` of pairs at ``min_cosine`` meets in one.

    That is measured on pairs of a random vector, or one of the ``sample`` of unit vectors, and another at that
    cosine from it, in a random direction or in that of another one of the sample.
    """
    dims = sample.shape[1]
    draw = np.random.default_rng([SEED, dims, 1])
    one, other = draw.standard_normal((2, PROBES, dims))
    one[:len(sample)], other[:len(sample) // 2] = sample, np.roll(sample, 1, axis=0)[:len(sample) // 2]
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (other * one).sum(axis=1, keepdims=True) * one
    other /= np.maximum(np.linalg.norm(other, axis=1, keepdims=True), 1e-300)
    other = min_cosine * one + (1 - min_cosine ** 2) ** 0.5 * other
    words = max(16, int((vectors * CAPS / PER_CAP) ** 0.5))
    while words > 4:
        met = [len(np.intersect1d(a, b)) > 0 for a, b in zip(decode_caps(one, words), decode_caps(other, words))]
        if np.mean(met) >= RECALL:
            break
        words = words * 2 // 3
    return words


def _unit(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def with_caps(vectors: DataFrame, words: dict[int, int]) -> DataFrame:
    """``id``, ``weight``, ``embedding`` and ``caps``; ``words`` has the size of the code for each number of
    dimensions, and filters of different dimensions have different numbers."""
    def decoded(batches):
        for batch in batches:
            dims = batch.column("embedding").value_lengths().to_numpy()
            for d in np.unique(dims):
                for at in np.array_split(np.flatnonzero(dims == d), (dims == d).sum() // 512 + 1):
                    some = batch.take(pa.array(at))
                    caps = [c + (int(d) << 40) for c in decode_caps(_unit(some.column("embedding")), words[int(d)])]
                    ends = pa.array(np.cumsum([0, *map(len, caps)]), pa.int32())
                    lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.empty(0, np.int64), *caps])))
                    yield pa.RecordBatch.from_arrays([*some.columns, lists], names=[*some.schema.names, "caps"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    return vectors.select("id", "weight", "embedding").mapInArrow(
        decoded, f"id bigint, weight bigint, embedding {kind}, caps array<bigint>")


def _matches(batches, least: float):
    """Links counted and edges found between two blocks of one filter, or within one (``b_id`` null)."""
    for batch in batches:
        out = [np.empty((3, 0), np.int64)]
        for i in range(batch.num_rows):
            cap, *sides = [c[i] for c in batch.columns]
            a = [s.values for s in sides[:4]]
            b = [s.values for s in sides[4:]] if sides[4].is_valid else a
            near = _unit(a[2]) @ _unit(b[2]).T >= least
            if a is b:
                np.fill_diagonal(near, False)
            if not near.any():
                continue
            rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
            near = near[np.ix_(rows, columns)] & ~_met_before(a[3].take(pa.array(rows)), b[3].take(pa.array(columns)), cap.as_py())
            ids_a, ids_b = a[0].to_numpy()[rows], b[0].to_numpy()[columns]
            out.append(np.stack([ids_a, near @ b[1].to_numpy()[columns], ids_a]))
            if a is not b:
                out.append(np.stack([ids_b, a[1].to_numpy()[rows] @ near, ids_b]))
            ends, to = spanning_links(near, ids_a, ids_b)
            out.append(np.stack([ends, np.zeros(len(ends), np.int64), to]))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(out, axis=1)], names=["id", "links", "to"])


def _met_before(a: pa.ListArray, b: pa.ListArray, cap: int) -> np.ndarray:
    """Whether two vectors share a filter with a lower number, where their link is counted instead."""
    known = np.unique(np.r_[a.flatten().to_numpy(), b.flatten().to_numpy()])
    known = known[known < cap]
    sides = []
    for lists in (a, b):
        row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        caps = lists.flatten().to_numpy()
        has = np.zeros((len(lists), len(known)), np.float32)
        has[row[caps < cap], np.searchsorted(known, caps[caps < cap])] = 1
        sides.append(has)
    return sides[0] @ sides[1].T > 0


def close_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``id``, ``links`` and ``to``: parts of each vector's number of links, and edges that connect linked ones.

    ``vectors`` has distinct ``id``, ``embedding`` without gaps and the ``weight`` with which it counts as a
    partner.  Vectors meet in the filters that both exceed and are compared there in double precision.
    The number of filters grows with the vectors, so that a filter holds about as many at any size.
    Only filters that need several blocks are shuffled again, to pair their blocks.
    """
    words = {}
    for dims, n in vectors.groupBy(F.size("embedding")).count().collect():
        some = vectors.where(F.size("embedding") == dims).orderBy(F.xxhash64("embedding")).limit(PROBES // 2)
        words[dims] = code_words(_unit(some.select("embedding").toArrow().column(0).combine_chunks()), n, min_cosine)
    caps = with_caps(vectors, words).select(F.explode("caps").alias("cap"), "id", "weight", "embedding", "caps")
    blocks = stored(pack_runs(caps, "cap", "id", BLOCK), "cap-blocks")
    crowded = stored(blocks.groupBy("cap").agg(F.count("*").alias("n")).where("n > 1").select("cap"), "cap-crowded")
    several = blocks.join(crowded, "cap", "left_semi")
    parts = ("id", "weight", "embedding", "caps")
    left = several.select("cap", F.col("first").alias("a_first"), *[F.col(c).alias(f"a_{c}") for c in parts])
    right = several.select("cap", F.col("first").alias("b_first"), *[F.col(c).alias(f"b_{c}") for c in parts])
    across = left.join(right, "cap").where("a_first < b_first").drop("a_first", "b_first")
    within = blocks.where(F.size("id") > 1).select(
        "cap", *[F.col(c).alias(f"a_{c}") for c in parts], *[F.lit(None).cast(blocks.schema[c].dataType).alias(f"b_{c}") for c in parts])
    return within.unionByName(across).mapInArrow(lambda batches: _matches(batches, min_cosine), "id bigint, links bigint, to bigint")


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """One row per row of ``vectors`` (``vec_id``, ``embedding``): ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    ``n_links`` counts the other rows with cosine ``min_cosine`` or more; ``component_id`` is the smallest
    vec_id reachable over links, itself included; ``kept`` marks the row that bears it.  Equal vectors
    are compared once.  A vector that is null, zero or has null, NaN or infinite components links
    with nothing, nor do vectors of different length.  A row without vec_id links with nothing, has no
    component_id and is kept.
    """
    e = F.col("embedding")
    bad = F.exists(e, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = (F.col("vec_id").isNotNull() & e.isNotNull() & ~bad & F.exists(e, lambda x: x != 0))
    rows = stored(vectors.select("vec_id", F.when(F.coalesce(sound, F.lit(False)), e).alias("embedding")), "cap-vectors")
    digest = [F.xxhash64("embedding").alias("h1"), F.xxhash64(F.lit(1), "embedding").alias("h2")]
    classes = stored(rows.where("embedding is not null").groupBy("embedding")
                     .agg(F.min("vec_id").alias("id"), F.count("*").alias("weight")), "cap-classes")
    found = stored(close_vectors(classes, min_cosine), "cap-links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select("id", "to"))
    classes = (classes.select("id", "weight", *digest).join(links, "id", "left")
               .join(components.withColumnRenamed("node", "id"), "id", "left")
               .select("h1", "h2", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id")))
    single = rows.where("embedding is null").select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    joined = rows.where("embedding is not null").select("vec_id", *digest).join(classes, ["h1", "h2"])
    return joined.select("vec_id", "n_links", "component_id").unionByName(single).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings, whatever their labels."""
    return near_duplicate_vectors(read(spark, data_dir, "embeddings"))
