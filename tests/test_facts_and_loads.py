"""Fact tables whose ids SQL cannot state, and jobs that write tables.

Fact rows are compared with SQL on every column but the id, and
the ids are checked for uniqueness.  Jobs that write are checked on what they
wrote: order within keyed files, partition folders, reruns that replace or
add nothing, quarantine counts and resolvable fact keys.
"""

from __future__ import annotations

import glob
import os

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from rows import as_bag
from starforge.operators import tagger
from starforge.plans import clickstream, keyed_tables, listening, rental, rental_loads, text
from starforge.plans.listening import SECOND_BATCH_FROM_MS
from starforge.schemas import ACTIVITY_LOG, SONG_CATALOG
from starforge.sources.files import write_partitioned

SONGPLAYS_EXACT_SQL = """
WITH p AS (SELECT DISTINCT * FROM activity_log WHERE page = 'NextSong'),
s AS (SELECT title, artist_name, CAST(duration AS DECIMAL(15,5)) AS d, min(song_id) AS song_id,
             arg_min(artist_id, song_id) AS artist_id FROM song_catalog GROUP BY 1, 2, 3)
SELECT make_timestamp(p.ts * 1000), TRY_CAST(p.userId AS BIGINT), p.level, s.song_id, s.artist_id, p.sessionId,
       p.location, p.userAgent
FROM p LEFT JOIN s ON s.title = p.song AND s.artist_name = p.artist AND s.d = CAST(p.length AS DECIMAL(15,5))
"""

SONGPLAYS_BY_TITLE_SQL = """
SELECT make_timestamp((a.ts // 1000) * 1000000) AS st, TRY_CAST(a.userId AS BIGINT), a.level, s.song_id,
       s.artist_id, a.sessionId, a.location, a.userAgent, year(st)::INTEGER, month(st)::INTEGER
FROM activity_log a JOIN (SELECT DISTINCT song_id, artist_id, title FROM song_catalog) s ON s.title = a.song
WHERE a.page = 'NextSong'
"""

_BATCH_ROWS = """
SELECT DISTINCT make_timestamp((a.ts // 1000) * 1000000) AS start_time, TRY_CAST(a.userId AS BIGINT) AS user_id,
       a.level, s.song_id, s.artist_id, a.sessionId AS session_id, a.location, a.userAgent AS user_agent
FROM activity_log a JOIN song_catalog s ON s.title = a.song
WHERE a.page = 'NextSong' AND a.userId <> '' AND {cond}
"""

SONGPLAYS_INCREMENTAL_SQL = f"""
WITH b1 AS ({_BATCH_ROWS.format(cond=f"a.ts < {SECOND_BATCH_FROM_MS}")}),
b2 AS ({_BATCH_ROWS.format(cond=f"a.ts >= {SECOND_BATCH_FROM_MS}")})
SELECT * FROM b1
UNION ALL
SELECT * FROM b2 WHERE NOT EXISTS (
  SELECT 1 FROM b1 WHERE b1.user_id = b2.user_id AND b1.session_id = b2.session_id)
"""

FACTS = {
    "songplays_exact": (listening.songplays_exact, SONGPLAYS_EXACT_SQL),
    "songplays_by_title": (listening.songplays_by_title, SONGPLAYS_BY_TITLE_SQL),
    "songplays_incremental": (listening.songplays_incremental, SONGPLAYS_INCREMENTAL_SQL),
}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(FACTS))
def test_fact_rows_match_sql_and_ids_are_unique(spark, duck, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    fn, sql = FACTS[name]
    df = fn(spark, data_dir)
    rows = df.collect()
    ids = [r.songplay_id for r in rows]
    assert None not in ids and len(ids) == len(set(ids))
    got = as_bag(tuple(r)[1:] for r in rows)
    assert got == as_bag(duck(data_dir).rows(sql))


def test_incremental_ids_run_from_one_without_gaps(spark, small_dir):
    ids = sorted(r.songplay_id for r in listening.songplays_incremental(spark, small_dir).collect())
    assert ids == list(range(1, len(ids) + 1))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_approx_listeners_within_allowed_error(spark, duck, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {(r.song, r.artist): r.listeners
           for r in clickstream.approx_song_listeners(spark, data_dir).collect()}
    exact = {(s, a): n for s, a, n in duck(data_dir).rows("""
        SELECT song, artist, count(DISTINCT userId) FROM activity_log
        WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL AND userId <> '' GROUP BY 1, 2""")}
    assert set(got) == set(exact)
    errors = [abs(got[k] - n) / n for k, n in exact.items()]
    assert all(got[k] == n for k, n in exact.items() if n <= 50)
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_every_token_is_tagged_and_proper_nouns_are_counted_from_tags(spark, duck, small_dir):
    tagged = text.tag_tokens(spark, small_dir)
    tokens = duck(small_dir).rows(f"""
        SELECT coalesce(sum(len(regexp_extract_all(text, '{tagger.TOKEN.replace("'", "''")}'))), 0)
        FROM documents""")[0][0]
    assert tagged.count() == tokens
    from_tags = {r.word: r.n for r in tagged.where(F.col("tag").isin("NNP", "NNPS"))
                 .groupBy("word").count().withColumnRenamed("count", "n").collect()}
    counts = {r.word: r.n for r in text.proper_noun_counts(spark, small_dir).collect()}
    assert counts == from_tags and counts


def _files(path: str) -> list[str]:
    return sorted(glob.glob(f"{path}/**/*.parquet", recursive=True))


def test_keyed_tables_sorted_in_clustering_order_one_bucket_per_key(spark, small_dir, tmp_path):
    out = str(tmp_path / "session_library")
    # Far below the size of a bucket, as real buckets are above the default.
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    try:
        keyed_tables.session_library(spark, small_dir, out_dir=out)
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    seen: dict = {}
    for path in _files(out):
        t = pq.read_table(path, columns=["session_id", "item_in_session"]).to_pylist()
        keys = [(r["session_id"], r["item_in_session"]) for r in t]
        assert keys == sorted(keys)
        for s, _ in keys:
            assert seen.setdefault(s, path) == path
    assert seen


def test_catalog_query_tables_write_three_keyed_tables(spark, small_dir, tmp_path):
    out = str(tmp_path / "catalog")
    counts = {r.table_name: r.row_count for r in keyed_tables.catalog_query_tables(spark, small_dir, out).collect()}
    assert set(counts) == {"songs_by_year", "songs_by_artist", "songs_by_title"}
    for name, part, clus in keyed_tables.CATALOG_LAYOUTS:
        files = _files(f"{out}/{name}")
        assert files
        for path in files:
            rows = pq.read_table(path).to_pylist()
            keys = [tuple(r[c] for c in part + clus) for r in rows]
            assert keys == sorted(keys)


def test_event_csv_reads_back_to_the_same_rows(spark, duck, odd_dir, tmp_path):
    out = str(tmp_path / "events")
    back = keyed_tables.event_table_consolidation(spark, odd_dir, out_dir=out)
    want = as_bag(duck(odd_dir).rows(keyed_tables.EVENT_TABLE_CONSOLIDATION_SQL))
    assert as_bag(back.collect()) == want
    first = open(glob.glob(f"{out}/event_data/*.csv")[0], encoding="utf-8").readline().rstrip("\n")
    assert first == ",".join(f'"{c}"' for c in keyed_tables.EVENT_COLUMNS)


def test_rental_star_fact_keys_resolve_and_rerun_replaces(spark, small_dir, tmp_path):
    out = str(tmp_path / "rental")
    star = rental_loads.write_rental_star(spark, small_dir, out)
    assert rental_loads.unresolved_fact_keys(star).count() == 0
    first = star.fact_sales.count()
    assert rental_loads.write_rental_star(spark, small_dir, out).fact_sales.count() == first


def test_decomposed_payments_rejoin_exactly(spark, odd_dir, tmp_path):
    counts = {r.table_name: r.row_count
              for r in rental_loads.decompose_payment_wide(spark, odd_dir, str(tmp_path / "dec")).collect()}
    assert counts["rejoin_mismatches"] == 0
    assert counts["payments"] == spark.read.parquet(f"{odd_dir}/payment.parquet").count()


def test_upsert_writes_a_new_table_beside_the_one_it_reads(spark, small_dir, tmp_path):
    out = str(tmp_path / "upsert")
    merged = listening.upsert_user_level(spark, small_dir, out_dir=out).count()
    before = spark.read.parquet(f"{out}/users").count()
    assert os.path.isdir(f"{out}/users_merged") and merged >= before > 0


def test_sequential_loads_equal_the_one_pass_numbering(spark, small_dir):
    log, catalog = listening.read_log(spark, small_dir), listening.read_catalog(spark, small_dir)
    first = listening.load_incremental(
        None, listening.incremental_fact_batch(listening.first_batch(log), catalog, None))
    second = listening.incremental_fact_batch(listening.second_batch(log), catalog, first)
    loaded = listening.load_incremental(first, second)
    assert as_bag(loaded.collect()) == as_bag(listening.songplays_incremental(spark, small_dir).collect())


def test_a_month_loaded_again_inserts_nothing_and_the_tables_equal_their_queries(spark, odd_dir):
    months = rental_loads.rental_star_monthly_load(spark, odd_dir).collect()
    star = {name: f"starforge.rental_{name}" for name in rental_loads.STAR_ORDER}
    again = rental_loads.load_rental_month(rental.RentalTables(spark, odd_dir), months[0]["load_month"], star)
    assert again == (0, 0, 0)
    for name, table in star.items():
        stored, query = spark.table(table), getattr(rental, name)(spark, odd_dir)
        assert stored.dtypes == query.dtypes
        assert as_bag(stored.collect()) == as_bag(query.collect())


def test_listing_the_star_columns_stores_no_rows_and_leaves_the_loaded_star_alone(spark, small_dir):
    rental_loads.rental_star_monthly_load(spark, small_dir)
    before = spark.table("starforge.rental_fact_sales").count()
    columns = rental_loads.star_schema_columns(spark, small_dir).collect()
    assert {r.table_name for r in columns} == set(rental_loads.STAR_ORDER)
    assert all(spark.table(f"starforge.rental_columns_{name}").isEmpty() for name in rental_loads.STAR_ORDER)
    assert spark.table("starforge.rental_fact_sales").count() == before > 0


@pytest.mark.parametrize("large", [0, 20, 1000])
def test_related_songs_are_exact_with_and_without_pairs_of_large_sessions(spark, duck, small_dir, large):
    log = clickstream.read_log(spark, small_dir)
    # a made-up session that holds every third song of the log, and one that holds every fifth
    song = F.xxhash64("song", "artist")
    log = log.unionByName(log.where(song % 3 == 0).withColumn("sessionId", F.lit(-1).cast("bigint"))).unionByName(
        log.where(song % 5 == 0).withColumn("sessionId", F.lit(-2).cast("bigint")))
    con = duckdb.connect()
    con.register("activity_log", log.toArrow())
    got = clickstream.related_songs_from(log, largest=4, large=large).collect()
    assert as_bag(got) == as_bag(con.execute(clickstream.RELATED_SONGS_SQL).fetchall())


def test_related_songs_rank_only_pairs_that_share_several_sessions(spark, monkeypatch):
    # made-up plays: every session has 30 songs of its own, and two that all sessions play
    rows = [("NextSong", s, f"artist {n % 7}", f"song {s} {n}") for s in range(5) for n in range(30)]
    rows += [("NextSong", s, "artist", f"hit {n}") for s in range(5) for n in range(2)]
    log = spark.createDataFrame(rows, "page string, sessionId bigint, artist string, song string")
    stored, write = [], clickstream.write_parquet
    monkeypatch.setattr(clickstream, "write_parquet", lambda df, path: (write(df, path), stored.append(spark.read.parquet(path).count())))
    got = clickstream.related_songs_from(log).collect()
    assert stored == [160, 2]  # songs of sessions, then the one pair of hits seen from either
    con = duckdb.connect()
    con.register("activity_log", log.toArrow())
    assert as_bag(got) == as_bag(con.execute(clickstream.RELATED_SONGS_SQL).fetchall())


def test_pairs_of_a_common_title_are_dealt_over_several_tasks(spark, duck, small_dir, monkeypatch):
    monkeypatch.setattr(listening, "TITLE_PAIRS", 20)
    pairs = listening.songplays_by_title(spark, small_dir)
    assert as_bag(tuple(r)[1:] for r in pairs.collect()) == as_bag(duck(small_dir).rows(SONGPLAYS_BY_TITLE_SQL))
    titles = listening.read_catalog(spark, small_dir).select("song_id", "title").distinct()
    tasks = pairs.withColumn("task", F.spark_partition_id()).join(titles, "song_id").groupBy("title").agg(F.count_distinct("task").alias("n"))
    assert tasks.agg(F.max("n")).first()[0] > 1


@pytest.fixture
def one_title(spark, tmp_path):
    """Tables made up for the test: three plays of a title that forty songs share."""
    play = {"page": "NextSong", "song": "Blue", "sessionId": 7, "userId": "1", "level": "free"}
    log = [play | {"ts": 1_552_000_000_000 + 1000 * i, "itemInSession": i} for i in range(3)]
    catalog = [{"song_id": f"S{i:02}", "artist_id": f"A{i:02}", "title": "Blue"} for i in range(40)]
    for name, rows, schema in [("activity_log", log, ACTIVITY_LOG), ("song_catalog", catalog, SONG_CATALOG)]:
        spark.createDataFrame([[r.get(f.name) for f in schema] for r in rows], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


@pytest.fixture
def checkpointed(monkeypatch):
    """The number of rows of every table that is checkpointed."""
    rows, checkpoint = [], DataFrame.checkpoint
    monkeypatch.setattr(DataFrame, "checkpoint", lambda df, *args, **kw: rows.append(df.count()) or checkpoint(df, *args, **kw))
    return rows


def test_plays_are_numbered_before_they_are_paired_with_songs(spark, one_title, checkpointed):
    found = listening.songplays_incremental(spark, one_title).orderBy("songplay_id").collect()
    assert [r.songplay_id for r in found] == list(range(1, 121))
    assert [r.start_time for r in found] == sorted(r.start_time for r in found)
    assert checkpointed == [3]


def test_rows_that_are_not_rebalanced_are_written_where_they_are(spark, tmp_path):
    rows = spark.range(0, 30, 1, 3).selectExpr("id", "1 AS month")
    write_partitioned(rows, f"{tmp_path}/t", ["month"], rebalance=False)
    assert len(glob.glob(f"{tmp_path}/t/month=1/*.parquet")) == 3
    assert as_bag(spark.read.parquet(f"{tmp_path}/t").collect()) == as_bag(rows.collect())


def test_pairs_of_a_common_title_take_few_bytes_each(spark, tmp_path):
    # made-up tables: 300 plays of a title that 3000 songs share
    log = spark.range(300).selectExpr("'NextSong' AS page", "'Blue' AS song", "1552000000000 + 61000 * id AS ts", "string(id % 90) AS userId",
                                      "'free' AS level", "id % 120 AS sessionId", "concat('City ', id % 80) AS location", "'agent' AS userAgent")
    catalog = spark.range(3000).selectExpr("'Blue' AS title", "md5(string(id)) AS song_id", "md5(string(-id)) AS artist_id")
    write_partitioned(listening.songplays_by_title_from(log, catalog), f"{tmp_path}/t", ["year", "month"], rebalance=False)
    assert spark.read.parquet(f"{tmp_path}/t").count() == 900_000
    assert sum(os.path.getsize(p) for p in glob.glob(f"{tmp_path}/t/*/*/*.parquet")) < 450_000
