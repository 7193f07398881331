"""Listening log and song catalog: dimension builders and the songplay facts.

Three published forms of the same star disagree on details, so there is one
fact builder per form over shared dimension builders:

* row-store form: exact (title, artist, duration) match, one row per play,
  millisecond time, Monday = 0;
* warehouse form: title match with fan-out, distinct rows, incremental loads
  that skip already loaded sessions, whole seconds, Sunday = 0;
* lake form: title match with fan-out, every play row, whole seconds,
  English weekday names, partitioned Parquet.

"First" and "newest" are always by ``(ts, sessionId, itemInSession)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.columns import nan_to_null
from starforge.functions.time import epoch_to_timestamp, weekday_of
from starforge.operators.dedupe import dedupe_by_key, latest_per_key
from starforge.operators.ids import dense_ids, unique_ids
from starforge.operators.joins import anti_join_keys, first_match_per_key, join_first_match
from starforge.operators.modeling import insert_ignore, insert_new_distinct, upsert_columns
from starforge.schemas import DURATION
from starforge.session import compact_files, default_partitions, scratch_dir
from starforge.sources.files import write_parquet
from starforge.sources.tables import read_table

PLAY_PAGE = "NextSong"
PLAY_ORDER = ["ts", "sessionId", "itemInSession"]

# Boundary between the first and the second load batch: 2019-04-16T00:00 UTC.
SECOND_BATCH_FROM = dt.datetime(2019, 4, 16, tzinfo=dt.timezone.utc)
SECOND_BATCH_FROM_MS = int(SECOND_BATCH_FROM.timestamp() * 1000)


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw listening log of a data folder, read against its declared schema."""
    return read_table(spark, data_dir, "activity_log")


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The song catalog of a data folder, read against its declared schema."""
    return read_table(spark, data_dir, "song_catalog")


def plays(log: DataFrame) -> DataFrame:
    """Play events: page exactly 'NextSong'."""
    return log.where(F.col("page") == F.lit(PLAY_PAGE))


def identified(log: DataFrame) -> DataFrame:
    """Events of identified users (non-empty ``userId``)."""
    return log.where(F.col("userId") != F.lit(""))


def user_number(col: str = "userId") -> Column:
    """``userId`` text as a number; NULL for the empty id."""
    return F.col(col).try_cast("bigint")


def first_batch(log: DataFrame) -> DataFrame:
    """Events before the batch boundary: the batch loaded first."""
    return log.where(F.col("ts") < F.lit(SECOND_BATCH_FROM_MS))


def second_batch(log: DataFrame) -> DataFrame:
    """Events from the batch boundary on: the later batch."""
    return log.where(F.col("ts") >= F.lit(SECOND_BATCH_FROM_MS))


# --------------------------------------------------------------------------
# Dimensions
# --------------------------------------------------------------------------

def songs_from(catalog: DataFrame) -> DataFrame:
    """One row per song id; repeated song files (identical rows) collapse."""
    return catalog.select("song_id", "title", "artist_id", "year",
                          F.col("duration").cast(DURATION).alias("duration")).distinct()


def artist_rows(catalog: DataFrame) -> DataFrame:
    """Artist attributes as given by each song, NaN coordinates as NULL."""
    return nan_to_null(catalog.select(
        "song_id", "artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude")))


def artists_from(catalog: DataFrame) -> DataFrame:
    """One row per artist; the artist's smallest song id supplies every attribute."""
    picked = dedupe_by_key(artist_rows(catalog), ["artist_id"], ["song_id"])
    return picked.select("artist_id", "name", "location", "latitude", "longitude")


def _user_attrs(df: DataFrame) -> DataFrame:
    return df.select(user_number().alias("user_id"), F.col("firstName").alias("first_name"),
                     F.col("lastName").alias("last_name"), "gender", "level", *PLAY_ORDER)


def users_latest_from(log: DataFrame) -> DataFrame:
    """One row per user with a play; attributes of the user's newest play."""
    users = _user_attrs(identified(plays(log)))
    return latest_per_key(users, ["user_id"], PLAY_ORDER).drop(*PLAY_ORDER)


def users_distinct_from(log: DataFrame) -> DataFrame:
    """Distinct user attribute combinations seen on plays (one per level, surname...)."""
    return _user_attrs(identified(plays(log))).drop(*PLAY_ORDER).distinct()


def build_users(log: DataFrame, policy: str = "latest") -> DataFrame:
    """User dimension from plays under one of the load rules.

    ``latest``: one row per user from the newest play; ``distinct``: one row per
    distinct attribute combination; ``first``: one row per user from the
    earliest play (insert-or-ignore); ``level_upsert``: the earliest play's
    names with the newest play's level (update of the level only).
    """
    users = _user_attrs(identified(plays(log)))
    if policy == "latest":
        return latest_per_key(users, ["user_id"], PLAY_ORDER).drop(*PLAY_ORDER)
    if policy == "distinct":
        return users.drop(*PLAY_ORDER).distinct()
    if policy == "first":
        return dedupe_by_key(users, ["user_id"], PLAY_ORDER).drop(*PLAY_ORDER)
    if policy == "level_upsert":
        empty = users.drop(*PLAY_ORDER).limit(0)
        return upsert_columns(empty, users, ["user_id"], ["level"], PLAY_ORDER)
    raise ValueError(f"unknown user policy {policy!r}")


def build_time(log: DataFrame, precision: str, weekday_style: str, plays_only: bool = True) -> DataFrame:
    """One row per distinct start time with its UTC calendar parts.

    Distinct epoch values are found first, so the calendar expressions run once
    per distinct time rather than once per event.
    """
    src = plays(log) if plays_only else log
    ms = F.col("ts") if precision == "ms" else F.floor(F.col("ts") / F.lit(1000)) * F.lit(1000)
    times = src.select(ms.alias("_ms")).distinct().select(
        epoch_to_timestamp("_ms", precision).alias("start_time"))
    st = F.col("start_time")
    return times.select(
        "start_time", F.hour(st).alias("hour"), F.dayofmonth(st).alias("day"), F.weekofyear(st).alias("week"),
        F.month(st).alias("month"), F.year(st).alias("year"), weekday_of(st, weekday_style).alias("weekday"))


def build_time_relational_from(log: DataFrame) -> DataFrame:
    """Time rows of plays at millisecond precision, Monday = 0."""
    return build_time(log, "ms", "monday0", plays_only=True)


def build_time_warehouse_from(log: DataFrame) -> DataFrame:
    """Time rows of every event in whole seconds, Sunday = 0."""
    return build_time(log, "s", "sunday0", plays_only=False)


def build_time_lake_from(log: DataFrame) -> DataFrame:
    """Time rows of plays in whole seconds with English weekday names."""
    return build_time(log, "s", "name", plays_only=True)


def build_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song dimension: one row per song of the catalog."""
    return songs_from(read_catalog(spark, data_dir))


def build_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist dimension: one row per artist, NaN coordinates as NULL."""
    return artists_from(read_catalog(spark, data_dir))


def build_users_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """User dimension from each user's newest play."""
    return users_latest_from(read_log(spark, data_dir))


def build_users_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """User dimension of distinct attribute combinations seen on plays."""
    return users_distinct_from(read_log(spark, data_dir))


def build_time_relational(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time dimension of plays at millisecond precision."""
    return build_time_relational_from(read_log(spark, data_dir))


def build_time_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time dimension of every logged event in whole seconds."""
    return build_time_warehouse_from(read_log(spark, data_dir))


def build_time_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time dimension of plays in whole seconds, weekday names."""
    return build_time_lake_from(read_log(spark, data_dir))


BUILD_SONGS_SQL = """
SELECT DISTINCT song_id, title, artist_id, year, CAST(duration AS DECIMAL(15,5)) AS duration FROM song_catalog
"""

BUILD_ARTISTS_SQL = """
SELECT artist_id, arg_min_null(artist_name, song_id) AS name, arg_min_null(artist_location, song_id) AS location,
       arg_min_null(CASE WHEN lower(CAST(artist_latitude AS VARCHAR)) NOT LIKE '%nan' THEN artist_latitude END, song_id) AS latitude,
       arg_min_null(CASE WHEN lower(CAST(artist_longitude AS VARCHAR)) NOT LIKE '%nan' THEN artist_longitude END, song_id) AS longitude
FROM song_catalog GROUP BY artist_id
"""

BUILD_USERS_LATEST_SQL = """
SELECT CAST(userId AS BIGINT) AS user_id,
       arg_max_null(firstName, (ts, sessionId, itemInSession)) AS first_name,
       arg_max_null(lastName, (ts, sessionId, itemInSession)) AS last_name,
       arg_max_null(gender, (ts, sessionId, itemInSession)) AS gender,
       arg_max_null(level, (ts, sessionId, itemInSession)) AS level
FROM activity_log WHERE page = 'NextSong' AND userId <> '' GROUP BY userId
"""

BUILD_USERS_DISTINCT_SQL = """
SELECT DISTINCT CAST(userId AS BIGINT) AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM activity_log WHERE page = 'NextSong' AND userId <> ''
"""

_TIME_PARTS = """hour(start_time)::INTEGER AS hour, day(start_time)::INTEGER AS day,
       weekofyear(start_time)::INTEGER AS week, month(start_time)::INTEGER AS month,
       year(start_time)::INTEGER AS year"""

BUILD_TIME_RELATIONAL_SQL = f"""
SELECT start_time, {_TIME_PARTS}, (isodow(start_time) - 1)::INTEGER AS weekday
FROM (SELECT DISTINCT make_timestamp(ts * 1000) AS start_time FROM activity_log WHERE page = 'NextSong')
"""

BUILD_TIME_WAREHOUSE_SQL = f"""
SELECT start_time, {_TIME_PARTS}, dayofweek(start_time)::INTEGER AS weekday
FROM (SELECT DISTINCT make_timestamp((ts // 1000) * 1000000) AS start_time FROM activity_log)
"""

BUILD_TIME_LAKE_SQL = f"""
SELECT start_time, {_TIME_PARTS}, dayname(start_time) AS weekday
FROM (SELECT DISTINCT make_timestamp((ts // 1000) * 1000000) AS start_time FROM activity_log
      WHERE page = 'NextSong')
"""

# --------------------------------------------------------------------------
# Song lookup and the three fact forms
# --------------------------------------------------------------------------


def distinct_plays(log: DataFrame) -> DataFrame:
    """Play rows with identical rows counted once."""
    return plays(log).distinct()


SONG_KEYS = ["title", "artist_name", "duration"]
SONG_TAKE = ["song_id", "artist_id"]


def song_lookup(catalog: DataFrame) -> DataFrame:
    """The catalog reduced to one song per (title, artist name, duration at five
    decimals), the smallest song id; stored once, it serves many lookups."""
    songs = catalog.select("song_id", "artist_id", "title", "artist_name",
                           F.col("duration").cast(DURATION).alias("duration"))
    return first_match_per_key(songs, SONG_KEYS, "song_id", SONG_TAKE)


def match_song(play_rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``song_id``/``artist_id`` from a ``song_lookup`` table; NULLs on a miss."""
    return join_first_match(play_rows, lookup, [F.col("song"), F.col("artist"), F.col("length").cast(DURATION)],
                            SONG_TAKE)


def match_exact(play_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``song_id``/``artist_id`` of the catalog song with equal title, artist
    name and duration (at five decimals); the smallest song id when several
    match, NULLs when none.  Every play row stays exactly once."""
    return match_song(play_rows, song_lookup(catalog))


def play_song_lookup_from(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each distinct play with the ids of its exactly matching catalog song, or NULLs."""
    matched = match_exact(distinct_plays(log), catalog)
    return matched.select(F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item_in_session"),
                          "ts", "song", "artist", "length", "song_id", "artist_id")


def play_song_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct play's song and artist ids by exact title, artist and duration."""
    return play_song_lookup_from(read_log(spark, data_dir), read_catalog(spark, data_dir))


PLAY_SONG_LOOKUP_SQL = """
WITH p AS (SELECT DISTINCT * FROM activity_log WHERE page = 'NextSong'),
s AS (SELECT title, artist_name, CAST(duration AS DECIMAL(15,5)) AS d, min(song_id) AS song_id,
             arg_min_null(artist_id, song_id) AS artist_id
      FROM song_catalog GROUP BY 1, 2, 3)
SELECT p.sessionId AS session_id, p.itemInSession AS item_in_session, p.ts, p.song, p.artist, p.length,
       s.song_id, s.artist_id
FROM p LEFT JOIN s ON s.title = p.song AND s.artist_name = p.artist AND s.d = CAST(p.length AS DECIMAL(15,5))
"""

_PLAY_COLUMNS = ["start_time", "user_id", "level", "session_id", "location", "user_agent"]
_FACT_COLUMNS = ["start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent"]


def _play_columns(df: DataFrame, precision: str, *keep: str) -> DataFrame:
    return df.select(*keep, epoch_to_timestamp("ts", precision).alias("start_time"), user_number().alias("user_id"),
                     "level", F.col("sessionId").alias("session_id"), "location", F.col("userAgent").alias("user_agent"))


def _fact_columns(df: DataFrame, precision: str, *keep: str) -> DataFrame:
    return _play_columns(df, precision, *keep, "song_id", "artist_id").select(*keep, *_FACT_COLUMNS)


def songplays_exact_from(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Row-store fact: one row per distinct play, exact song match or NULL ids."""
    facts = _fact_columns(match_exact(distinct_plays(log), catalog), "ms")
    return unique_ids(facts, "songplay_id")


def songplays_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-store songplays fact: one row per distinct play, exact song match or NULL ids."""
    return songplays_exact_from(read_log(spark, data_dir), read_catalog(spark, data_dir))


# Most pairs of plays and songs with the same title that stay together in the title join.
TITLE_PAIRS = 5_000_000


def songs_by_title(catalog: DataFrame) -> DataFrame:
    """``song``, ``song_id`` and ``artist_id`` of every catalog song, repeated songs once."""
    return catalog.select(F.col("title").alias("song"), "song_id", "artist_id").distinct()


def title_matches(play_rows: DataFrame, songs: DataFrame) -> DataFrame:
    """Each play paired with every song of the same title (fan-out by design).

    The pairs can be thousands of times as many as the plays, so callers prepare
    the plays before this join and don't shuffle or sort its rows after it.  Plays
    of titles with very many pairs are dealt over several parts, and each part
    gets all songs of the title, so no task makes most of the pairs.
    """
    spark = compact_files(play_rows.sparkSession)
    pairs = play_rows.groupBy("song").agg(F.count("*").alias("_plays")).join(
        songs.groupBy("song").agg(F.count("*").alias("_songs")), "song")
    parts = F.ceil(F.col("_plays") * F.col("_songs") / F.lit(TITLE_PAIRS))
    # Few titles, however large the tables: each stands for millions of pairs.
    common = F.broadcast(pairs.select("song", parts.alias("_parts")).where(F.col("_parts") > 1))
    of_title = F.coalesce("_parts", F.lit(1).cast("long"))
    dealt = play_rows.join(common, "song", "left").withColumn("_part", F.pmod(F.xxhash64(*_PLAY_COLUMNS), of_title))
    copied = songs.join(common, "song", "left").withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), of_title - 1)))
    # A given number, as Spark would merge partitions by the plays in them, not by the pairs to come.
    number, keys = default_partitions(spark), ["song", "_part"]
    return (dealt.drop("_parts").repartition(number, *keys)
            .join(copied.drop("_parts").repartition(number, *keys), keys).drop(*keys))


def songplays_by_title_from(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lake fact: one row per play row and distinct song sharing its title."""
    played = _play_columns(plays(log), "s", "song").withColumns({"year": F.year("start_time"), "month": F.month("start_time")})
    facts = title_matches(played, songs_by_title(catalog)).select(*_FACT_COLUMNS, "year", "month")
    return unique_ids(facts, "songplay_id")


def songplays_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lake songplays fact: one row per play and catalog song of the same title."""
    return songplays_by_title_from(read_log(spark, data_dir), read_catalog(spark, data_dir))


def numbered_title_matches(play_rows: DataFrame, catalog: DataFrame, order: list[str]) -> DataFrame:
    """Distinct fact rows of plays and songs of the same title, with ids from 1 in ``order``.

    ``play_rows`` are distinct.  A song id has one title, so their pairs with the
    distinct songs are distinct too.  Each play sets aside one id for each song
    of its title and each song has a place among these, so the ids are known
    before the join.
    """
    songs = songs_by_title(catalog)
    place = F.row_number().over(Window.partitionBy("song").orderBy("song_id", "artist_id"))
    counted = play_rows.join(songs.groupBy("song").agg(F.count("*").alias("_songs")), "song")
    first = dense_ids(counted, order, "_first", start=0, width="_songs")
    matched = title_matches(first.drop("_songs"), songs.withColumn("_place", place))
    return matched.select((F.col("_first") + F.col("_place")).alias("songplay_id"), *_FACT_COLUMNS)


def incremental_fact_batch(batch_log: DataFrame, catalog: DataFrame, loaded: DataFrame | None) -> DataFrame:
    """Warehouse fact rows a batch adds, with ids from 1 in time order: distinct title matches
    of plays of identified users, skipping every (user, session) already loaded."""
    rows = _play_columns(identified(plays(batch_log)), "s", "song").distinct()
    if loaded is not None:
        rows = anti_join_keys(rows, loaded, ["user_id", "session_id"])
    return numbered_title_matches(rows, catalog, ["start_time", "user_id", "session_id"])


def after_loaded(loaded: DataFrame | None, batch_rows: DataFrame) -> DataFrame:
    """The rows of a batch with their ids moved behind the highest loaded one."""
    if loaded is None:
        return batch_rows
    # The highest loaded id, evaluated once as a scalar subquery.
    high = loaded.agg(F.coalesce(F.max("songplay_id"), F.lit(0))).scalar()
    return batch_rows.withColumn("songplay_id", high + F.col("songplay_id"))


def load_incremental(target: DataFrame | None, batch_rows: DataFrame) -> DataFrame:
    """Append a batch after the highest loaded id."""
    added = after_loaded(target, batch_rows)
    return added if target is None else target.unionByName(added)


def songplays_incremental_from(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Warehouse fact after two load batches (before and from the batch boundary).

    Equal to loading the first batch into an empty table and then the second
    with ``load_incremental``: both batches are numbered in one pass, ordered
    by batch first, so the second batch's ids follow the first batch's highest.
    A session is loaded if the catalog has the title of one of its plays, which
    a semi-join tells without the fan-out of the title join.
    """
    first, second = (_play_columns(identified(plays(batch)), "s", "song") for batch in (first_batch(log), second_batch(log)))
    loaded = first.join(catalog.select(F.col("title").alias("song")), "song", "left_semi")
    second = anti_join_keys(second, loaded, ["user_id", "session_id"])
    both = first.withColumn("_batch", F.lit(1)).unionByName(second.withColumn("_batch", F.lit(2))).distinct()
    return numbered_title_matches(both, catalog, ["_batch", "start_time", "user_id", "session_id"])


def songplays_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse fact after two batches."""
    return songplays_incremental_from(read_log(spark, data_dir), read_catalog(spark, data_dir))


def songplay_ids_from(log: DataFrame) -> DataFrame:
    """Dense ids 1..N over distinct plays in play order."""
    ordered = distinct_plays(log).select(*PLAY_ORDER, "userId")
    numbered = dense_ids(ordered, PLAY_ORDER, "songplay_id", start=1)
    return numbered.select("songplay_id", "ts", F.col("sessionId").alias("session_id"),
                           F.col("itemInSession").alias("item_in_session"), F.col("userId").alias("user_id"))


def songplay_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense ids 1..N over the distinct plays in play order."""
    return songplay_ids_from(read_log(spark, data_dir))


# --------------------------------------------------------------------------
# Incremental user and artist loads
# --------------------------------------------------------------------------

def _batch_users(log: DataFrame) -> DataFrame:
    return _user_attrs(identified(plays(log)))


def upsert_user_level_from(log: DataFrame) -> DataFrame:
    """Users of the first batch, then the second batch applied: new users are
    inserted, existing users take only their newest level."""
    target = users_latest_from(first_batch(log))
    return upsert_columns(target, _batch_users(second_batch(log)), ["user_id"], ["level"], PLAY_ORDER)


def insert_ignore_users_from(log: DataFrame) -> DataFrame:
    """Two batches with insert-or-ignore: present rows win, a batch adds each new user's first play."""
    empty = _batch_users(log).drop(*PLAY_ORDER).limit(0)
    after_first = insert_ignore(empty, _batch_users(first_batch(log)), ["user_id"], PLAY_ORDER)
    return insert_ignore(after_first, _batch_users(second_batch(log)), ["user_id"], PLAY_ORDER)


def insert_ignore_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """User table after two insert-or-ignore batches: each user's earliest play wins."""
    return insert_ignore_users_from(read_log(spark, data_dir))


def artists_distinct_load_from(catalog: DataFrame) -> DataFrame:
    """Warehouse artist load into an empty table: distinct rows with unseen ids."""
    rows = artist_rows(catalog).drop("song_id")
    empty = rows.limit(0)
    return insert_new_distinct(empty, rows, ["artist_id"])


def artists_distinct_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse artist load: distinct artist rows with ids not yet present."""
    return artists_distinct_load_from(read_catalog(spark, data_dir))


def unseen_session_events_from(log: DataFrame) -> DataFrame:
    """Events of the second batch whose (user, session) was not in the first."""
    return anti_join_keys(second_batch(log), first_batch(log), ["userId", "sessionId"])


def unseen_session_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Later-batch events whose (user, session) the first batch did not hold."""
    return unseen_session_events_from(read_log(spark, data_dir))


_ORDER = "(ts, sessionId, itemInSession)"

UPSERT_USER_LEVEL_SQL = f"""
WITH p AS (SELECT * FROM activity_log WHERE page = 'NextSong' AND userId <> ''),
t AS (SELECT userId, arg_max_null(firstName, {_ORDER}) AS f, arg_max_null(lastName, {_ORDER}) AS l,
             arg_max_null(gender, {_ORDER}) AS g, arg_max_null(level, {_ORDER}) AS lv
      FROM p WHERE ts < {SECOND_BATCH_FROM_MS} GROUP BY userId),
b AS (SELECT userId, arg_min_null(firstName, {_ORDER}) AS f, arg_min_null(lastName, {_ORDER}) AS l,
             arg_min_null(gender, {_ORDER}) AS g, arg_max_null(level, {_ORDER}) AS lv
      FROM p WHERE ts >= {SECOND_BATCH_FROM_MS} GROUP BY userId)
SELECT CAST(coalesce(t.userId, b.userId) AS BIGINT) AS user_id,
       CASE WHEN t.userId IS NOT NULL THEN t.f ELSE b.f END AS first_name,
       CASE WHEN t.userId IS NOT NULL THEN t.l ELSE b.l END AS last_name,
       CASE WHEN t.userId IS NOT NULL THEN t.g ELSE b.g END AS gender,
       CASE WHEN b.userId IS NOT NULL THEN b.lv ELSE t.lv END AS level
FROM t FULL OUTER JOIN b ON t.userId = b.userId
"""

INSERT_IGNORE_USERS_SQL = f"""
SELECT CAST(userId AS BIGINT) AS user_id, arg_min_null(firstName, {_ORDER}) AS first_name,
       arg_min_null(lastName, {_ORDER}) AS last_name, arg_min_null(gender, {_ORDER}) AS gender,
       arg_min_null(level, {_ORDER}) AS level
FROM activity_log WHERE page = 'NextSong' AND userId <> '' GROUP BY userId
"""

ARTISTS_DISTINCT_LOAD_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       CASE WHEN lower(CAST(artist_latitude AS VARCHAR)) NOT LIKE '%nan' THEN artist_latitude END AS latitude,
       CASE WHEN lower(CAST(artist_longitude AS VARCHAR)) NOT LIKE '%nan' THEN artist_longitude END AS longitude
FROM song_catalog
"""

UNSEEN_SESSION_EVENTS_SQL = f"""
SELECT * FROM activity_log n
WHERE n.ts >= {SECOND_BATCH_FROM_MS}
  AND NOT EXISTS (SELECT 1 FROM activity_log o WHERE o.ts < {SECOND_BATCH_FROM_MS}
                  AND o.userId = n.userId AND o.sessionId = n.sessionId)
"""

SONGPLAY_IDS_SQL = """
SELECT row_number() OVER (ORDER BY ts, sessionId, itemInSession) AS songplay_id, ts, sessionId AS session_id,
       itemInSession AS item_in_session, userId AS user_id
FROM (SELECT DISTINCT * FROM activity_log WHERE page = 'NextSong')
"""


def upsert_user_level(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the user table of the first batch, apply the later plays to it and
    write the merged table to a new folder, never over the table being read."""
    out = out_dir or scratch_dir(spark, "upsert_user_level")
    log = read_log(spark, data_dir)
    write_parquet(users_latest_from(first_batch(log)), f"{out}/users")
    target = spark.read.parquet(f"{out}/users")
    merged = upsert_columns(target, _batch_users(second_batch(log)), ["user_id"], ["level"], PLAY_ORDER)
    write_parquet(merged, f"{out}/users_merged")
    return spark.read.parquet(f"{out}/users_merged")
