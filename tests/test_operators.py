"""Operators on small hand-built tables, odd rows included, checked against brute force."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from pyspark.sql import functions as F
from starforge.functions.time import date_key, epoch_to_timestamp, is_weekend, weekday_of
from starforge.operators.dedupe import dedupe_by_key, latest_per_key
from starforge.operators.ids import dense_ids
from starforge.operators.joins import anti_join_keys, lookup_first_match, not_in
from starforge.operators.keyed import key_profile
from starforge.operators.modeling import (decompose, insert_ignore, insert_new_distinct, to_first_normal_form,
                                          upsert_columns)
from starforge.operators.topk import top_k
from starforge.operators.windows import markers_at_or_after
from starforge.plans.text import tag_texts, word_count_from
from starforge.plans.weblog import parse_access_log
from starforge.sources.files import read_csv_typed, write_csv


def test_latest_and_first_per_key_with_null_keys(spark):
    df = spark.createDataFrame(
        [("a", 1, "x"), ("a", 3, "y"), ("a", 2, "z"), (None, 5, "n1"), (None, 7, "n2"), ("b", 1, None)],
        "k string, ts int, v string")
    latest = {r.k: r.v for r in latest_per_key(df, ["k"], ["ts"]).collect()}
    first = {r.k: r.v for r in dedupe_by_key(df, ["k"], ["ts"]).collect()}
    assert latest == {"a": "y", None: "n2", "b": None}
    assert first == {"a": "x", None: "n1", "b": None}


def test_dense_ids_are_gapless_in_order_across_partitions(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 20), rng.randint(0, 3), i) for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b int, c int").repartition(5)
    out = dense_ids(df, ["a", "b"], "id", start=1, partitions=4).collect()
    ids = sorted(r.id for r in out)
    assert ids == list(range(1, len(rows) + 1))
    by_id = sorted(out, key=lambda r: r.id)
    assert [(r.a, r.b) for r in by_id] == sorted((a, b) for a, b, _ in rows)


def _brute_markers(rows, tie_break):
    """Per key, markers at or after each row: RANGE over ts, or ROWS by (ts, tie) descending."""
    out = {}
    for key, group in itertools.groupby(sorted(rows, key=lambda r: r[0]), key=lambda r: r[0]):
        group = list(group)
        for r in group:
            if tie_break:
                count = sum(1 for o in group if o[3] and (o[1], o[2]) >= (r[1], r[2]))
            else:
                count = sum(1 for o in group if o[3] and o[1] >= r[1])
            out[(r[0], r[1], r[2])] = count
    return out


def test_markers_at_or_after_match_brute_force_for_hot_key(spark):
    rng = random.Random(3)
    rows = []
    for i in range(600):
        user = "hot" if i % 3 else rng.choice(["u1", "u2", ""])
        ts = rng.randint(0, 10 * 60_000)  # ten minutes: many one-minute buckets
        rows.append((user, ts, i, rng.random() < 0.2))
    rows += [("hot", 120_000, 1000, True), ("hot", 120_000, 1001, False)]  # equal ts, marker and not
    df = spark.createDataFrame(rows, "u string, ts long, seq int, m boolean")
    for tie_break in ([], ["seq"]):
        got = markers_at_or_after(df, ["u"], "ts", F.col("m"), "n", tie_break=tie_break).collect()
        want = _brute_markers(rows, bool(tie_break))
        assert len(got) == len(rows)
        assert {(r.u, r.ts, r.seq): r.n for r in got} == want


def test_upsert_keeps_target_attributes_and_takes_newest_level(spark):
    target = spark.createDataFrame([(1, "Ann", "free"), (2, "Bob", "paid")], "id int, name string, level string")
    batch = spark.createDataFrame(
        [(1, "Annie", "paid", 10), (1, "Annie", "free", 20), (3, "Cy", "free", 5), (3, "Cyrus", "paid", 9)],
        "id int, name string, level string, ts int")
    out = {r.id: (r.name, r.level) for r in upsert_columns(target, batch, ["id"], ["level"], ["ts"]).collect()}
    assert out == {1: ("Ann", "free"), 2: ("Bob", "paid"), 3: ("Cy", "paid")}


def test_insert_ignore_and_insert_new_distinct(spark):
    target = spark.createDataFrame([(1, "a")], "id int, v string")
    batch = spark.createDataFrame([(1, "b", 1), (2, "c", 2), (2, "d", 1), (3, None, 1)],
                                  "id int, v string, ts int")
    ignored = sorted(insert_ignore(target, batch, ["id"], ["ts"]).collect())
    assert [tuple(r) for r in ignored] == [(1, "a"), (2, "d"), (3, None)]
    distinct = insert_new_distinct(target, batch.drop("ts").union(batch.drop("ts")), ["id"]).collect()
    assert sorted((r.id, r.v or "") for r in distinct) == [(1, "a"), (2, "c"), (2, "d"), (3, "")]


def test_not_in_follows_sql_null_rule(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "x int")
    with_null = spark.createDataFrame([(1,), (None,)], "y int")
    without_null = spark.createDataFrame([(1,)], "y int")
    empty = spark.createDataFrame([], "y int")
    assert not_in(left, "x", with_null, "y").count() == 0
    assert [r.x for r in not_in(left, "x", without_null, "y").collect()] == [2]
    assert sorted((r.x is None, r.x) for r in not_in(left, "x", empty, "y").collect()) == [
        (False, 1), (False, 2), (True, None)]


def test_anti_join_never_matches_null_keys(spark):
    new = spark.createDataFrame([("u", 1), ("u", None), ("", 2), ("v", 1)], "u string, s int")
    old = spark.createDataFrame([("u", 1), ("u", None), ("", 2)], "u string, s int")
    kept = [(r.u, r.s) for r in anti_join_keys(new, old, ["u", "s"]).collect()]
    assert sorted(kept, key=str) == sorted([("u", None), ("v", 1)], key=str)


def test_lookup_first_match_takes_smallest_and_never_fans_out(spark):
    events = spark.createDataFrame([(1, "t"), (2, "t"), (3, "z"), (4, None)], "e int, title string")
    catalog = spark.createDataFrame([("S2", "A2", "t"), ("S1", "A1", "t"), ("S3", "A3", None)],
                                    "song_id string, artist_id string, title string")
    out = lookup_first_match(events, catalog, [(F.col("title"), "title")], "song_id", ["song_id", "artist_id"])
    assert sorted((r.e, r.song_id, r.artist_id) for r in out.collect()) == [
        (1, "S1", "A1"), (2, "S1", "A1"), (3, None, None), (4, None, None)]


def test_top_k_ranks_and_cuts_ties_by_order(spark):
    df = spark.createDataFrame([("b", 3), ("a", 3), ("c", 1), ("d", 2)], "k string, n int")
    out = top_k(df, 2, [F.col("n").desc(), F.col("k").asc()]).collect()
    assert [tuple(r) for r in out] == [(1, "a", 3), (2, "b", 3)]


def test_key_profile_counts_null_keys_as_values(spark):
    df = spark.createDataFrame([(1, 0), (1, 0), (1, 1), (None, 0), (None, 0), (2, None)], "p int, c int")
    r = key_profile(df, ["p"], ["c"]).collect()[0]
    assert (r.input_rows, r.distinct_keys, r.overwritten, r.partitions, r.max_partition_rows) == (6, 4, 2, 3, 3)


def test_first_normal_form_and_decompose_round_trip(spark):
    films = spark.createDataFrame([(1, ["A", "B", "A"]), (2, []), (3, None)], "id int, f array<string>")
    flat = to_first_normal_form(films, "f", "feature").collect()
    assert sorted((r.id, r.feature) for r in flat) == [(1, "A"), (1, "A"), (1, "B")]
    wide = spark.createDataFrame([(1, "x", None), (2, "x", None), (3, "y", "z"), (4, None, None)],
                                 "pid int, a string, b string")
    parent, child = decompose(wide, ["a", "b"], "cid")
    child = child.cache()  # ids are assigned once; the parent's join reads the cached copy
    back = parent.join(child, "cid").select("pid", "a", "b")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, wide.collect()), key=str)


def test_csv_round_trip_keeps_nulls_empty_strings_quotes_and_newlines(spark, tmp_path):
    rows = [("plain", 1, 1.5), ("", 2, None), (None, None, 0.0), ('say "hi", ok', 3, -2.25),
            ("two\nlines", 4, 1e-9), ("\\N", 5, 3.0), ("\\back", 6, 4.0), ("  padded  ", 7, 5.0), ("Ünï", 8, 6.0)]
    df = spark.createDataFrame(rows, "s string, i int, d double")
    path = str(tmp_path / "csv")
    write_csv(df, path, quote_all=True, keep_nulls=True)
    back = read_csv_typed(spark, path, df.schema, header=True, multiline=True, keep_nulls=True)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


# Made-up access-log lines, valid and broken, for the parser test.
LOG_LINES = [
    ('in24.inetnebr.com - - [01/Aug/1995:00:00:01 -0400] "GET /shuttle/missions/sts-68/news/sts-68-mcc-05.txt '
     'HTTP/1.0" 200 1839'),
    '10.0.0.1 - bob [07/Mar/2019:23:59:59 +0200] "POST /api?q=a&b=c" 304 -   ',
    '10.0.0.1 - - [30/Feb/2019:10:00:00 +0000] "GET / HTTP/1.1" 200 10',
    '10.0.0.1 - - [07/Foo/2019:10:00:00 +0000] "GET / HTTP/1.1" 200 10',
    '10.0.0.1 - - [07/Mar/2019:10:00:00 +0000] "GET / HTTP/1.1" 200',
    '',
    'junk',
]


def test_parse_access_log_marks_invalid_lines(spark):
    lines = spark.createDataFrame([(v,) for v in LOG_LINES] + [(None,)], "value string")
    out = parse_access_log(lines).collect()
    assert [r.is_valid for r in out] == [True, True, False, False, False, False, False, False]
    first, second = out[0], out[1]
    assert first.parsed_date_time == dt.datetime(1995, 8, 1, 4, 0, 1)
    assert (first.method, first.protocol, first.response_code, first.content_size_bytes) == (
        "GET", "HTTP/1.0", "200", 1839)
    assert (second.user_id, second.endpoint, second.protocol, second.content_size, second.content_size_bytes) == (
        "bob", "/api?q=a&b=c", "", "-", 0)
    assert second.parsed_date_time == dt.datetime(2019, 3, 7, 21, 59, 59)
    assert all(r.host is None and r.parsed_date_time is None for r in out[2:])


def test_time_parts_and_weekday_conventions(spark):
    df = spark.createDataFrame([(-1,), (1546214400000,), (1546300799999,)], "ms long")  # 1969, 2018-12-31
    out = df.select(
        epoch_to_timestamp("ms", "s").alias("s"), epoch_to_timestamp("ms", "ms").alias("m"),
        weekday_of(epoch_to_timestamp("ms", "ms"), "monday0").alias("w0"),
        weekday_of(epoch_to_timestamp("ms", "ms"), "sunday0").alias("s0"),
        weekday_of(epoch_to_timestamp("ms", "ms"), "name").alias("name"),
        F.weekofyear(epoch_to_timestamp("ms", "ms")).alias("week"),
        date_key(epoch_to_timestamp("ms", "ms")).alias("dk"),
        is_weekend(epoch_to_timestamp("ms", "ms")).alias("we")).collect()
    assert out[0].s == dt.datetime(1969, 12, 31, 23, 59, 59)
    assert out[1].m == dt.datetime(2018, 12, 31, 0, 0)
    assert (out[1].w0, out[1].s0, out[1].name, out[1].week, out[1].dk, out[1].we) == (
        0, 1, "Monday", 1, 20181231, False)
    assert out[2].m == dt.datetime(2018, 12, 31, 23, 59, 59, 999000)


def test_word_count_splits_on_every_whitespace_kind(spark):
    docs = spark.createDataFrame([("a b\tc\nd\re\ff\x0bg",), ("  a  A, a",), (None,), ("",)], "text string")
    got = {r.word: r.n for r in word_count_from(docs).collect()}
    assert got == {"a": 3, "b": 1, "c": 1, "d": 1, "e": 1, "f": 1, "g": 1, "A,": 1}


def test_texts_are_tagged_by_models_learned_from_them(spark):
    docs = spark.createDataFrame([(1, "The cat met Alice in Rome. Then the Smiths left.", "en"), (2, None, "en"), (3, "Salut !", None)],
                                 "doc_id int, text string, lang string")
    tagged = tag_texts(docs).collect()
    tags = {r.word: r.tag for r in tagged}
    assert tags["Alice"] == "NNP" and tags["Rome"] == "NNP" and tags["Smiths"] == "NNP"
    assert tags["The"] == "DT" and tags["."] == "."
    assert sorted(r["index"] for r in tagged if r.doc_id == 1) == list(range(12))


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master, self.checkpoint = master, checkpoint

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = f"{path.rstrip('/')}/ctx"


class _Session:
    def __init__(self, master, conf=None, checkpoint=None):
        self.conf, self.sparkContext = _Conf(conf or {}), _Context(master, checkpoint)


def test_checkpoint_root_prefers_the_session_then_the_context_and_never_guesses_on_a_cluster():
    import pytest
    from starforge.session import checkpoint_root
    named = _Session("yarn", {"spark.checkpoint.dir": "hdfs://nn/ckpt/"})
    assert checkpoint_root(named) == "hdfs://nn/ckpt" and named.sparkContext.checkpoint == "hdfs://nn/ckpt/ctx"
    assert checkpoint_root(_Session("yarn", checkpoint="hdfs://nn/c")) == "hdfs://nn/c"
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session("yarn"))
    local = _Session("local[2]")
    first = checkpoint_root(local)
    assert first.endswith("/ctx") and checkpoint_root(local) == first


def test_events_of_a_common_key_are_matched_by_several_tasks(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        # made-up events: nine of ten have the same key
        events = spark.range(0, 40_000, 1, 8).selectExpr("id", "if(id % 10 > 0, 0, id) AS k")
        catalog = spark.range(100).selectExpr("id * 10 AS key", "id AS pick")
        found = lookup_first_match(events, catalog, [(F.col("k"), "key")], "pick", ["pick"])
        rows = [r for r in found.withColumn("task", F.spark_partition_id()).collect() if r.k == 0]
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert len(rows) == 36_001 and {r.pick for r in rows} == {0}
    assert len({r.task for r in rows}) > 1
