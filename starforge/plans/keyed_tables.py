"""Query-first keyed tables over the listening log and the song catalog.

Each table answers one question and is keyed for it: bucketed on its
partition key and sorted by partition key and clustering columns, one row per
primary key with the newest row (largest ``ts``) winning.  Jobs that store
tables take an output folder; the registered queries write under a fresh
folder of the session's shared checkpoint location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.aggregates import table_counts
from starforge.operators.ids import dense_ids
from starforge.operators.keyed import key_prefix_lookup, key_profile, keyed_rows, write_keyed_table
from starforge.operators.topk import top_k
from starforge.plans.listening import read_catalog, read_log, user_number
from starforge.schemas import DURATION
from starforge.session import checkpoint_root, scratch_dir
from starforge.sources.files import TABLE_NAMESPACE, read_csv_typed, write_csv

EVENT_COLUMNS = ["artist", "firstName", "gender", "itemInSession", "lastName", "length", "level",
                 "location", "sessionId", "song", "userId"]


def _table_name(name: str) -> str:
    return f"{TABLE_NAMESPACE}.{name}"


def with_artist(log: DataFrame) -> DataFrame:
    """Event rows naming an artist (NULL and '' dropped)."""
    return log.where(F.col("artist").isNotNull() & (F.col("artist") != F.lit("")))


def session_library_rows(log: DataFrame) -> DataFrame:
    """One row per (session, item) of events naming an artist; the newest row wins."""
    rows = with_artist(log).select(
        F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item_in_session"),
        "artist", "song", F.col("length").cast(DURATION).alias("song_length"), "ts")
    return keyed_rows(rows, ["session_id"], ["item_in_session"], ["ts"]).drop("ts")


def user_session_playlist_rows(log: DataFrame) -> DataFrame:
    """One row per (user, session, item) of identified events naming an artist; the newest wins."""
    rows = with_artist(log).where(F.col("userId") != F.lit("")).select(
        user_number().alias("user_id"), F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"), "artist", "song",
        F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"), "ts")
    return keyed_rows(rows, ["user_id", "session_id"], ["item_in_session"], ["ts"]).drop("ts")


def song_listeners_rows(log: DataFrame) -> DataFrame:
    """One row per (song, user) of identified events naming an artist; the newest wins."""
    rows = with_artist(log).where(F.col("userId") != F.lit("")).select(
        "song", user_number().alias("user_id"), "artist", F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"), "ts")
    return keyed_rows(rows, ["song"], ["user_id"], ["ts"]).drop("ts")


def session_library(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Which artist, song and length were played at item i of session s."""
    out = out_dir or scratch_dir(spark, "session_library")
    rows = session_library_rows(read_log(spark, data_dir))
    return write_keyed_table(rows, _table_name("session_library"), ["session_id"], ["item_in_session"], out)


def user_session_playlist(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Songs of one user's session in play order, with the user's name."""
    out = out_dir or scratch_dir(spark, "user_session_playlist")
    rows = user_session_playlist_rows(read_log(spark, data_dir))
    return write_keyed_table(rows, _table_name("user_session_playlist"), ["user_id", "session_id"],
                             ["item_in_session"], out)


def song_listeners(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Everyone who listened to a song, once each, ordered by user id."""
    out = out_dir or scratch_dir(spark, "song_listeners")
    rows = song_listeners_rows(read_log(spark, data_dir))
    return write_keyed_table(rows, _table_name("song_listeners"), ["song"], ["user_id"], out)


def session_item(table: DataFrame, session_id: int, item_in_session: int) -> DataFrame:
    """Artist, song and length played at one item of one session (at most one row)."""
    return key_prefix_lookup(table, ["item_in_session"], session_id=session_id,
                             item_in_session=item_in_session).select("artist", "song", "song_length")


def session_playlist(table: DataFrame, user_id: int, session_id: int) -> DataFrame:
    """Songs of one user's session in play order, with the user's name."""
    return key_prefix_lookup(table, ["item_in_session"], user_id=user_id, session_id=session_id).select(
        "item_in_session", "artist", "song", "first_name", "last_name")


def listeners_of(table: DataFrame, song: str) -> DataFrame:
    """Everyone who listened to one song, once each, by user id."""
    return key_prefix_lookup(table, ["user_id"], song=song).select("user_id", "first_name", "last_name")


SESSION_LIBRARY_SQL = """
SELECT sessionId AS session_id, itemInSession AS item_in_session,
       arg_max_null(artist, ts) AS artist, arg_max_null(song, ts) AS song,
       CAST(arg_max_null(length, ts) AS DECIMAL(15,5)) AS song_length
FROM activity_log WHERE artist IS NOT NULL AND artist <> '' GROUP BY 1, 2
"""

USER_SESSION_PLAYLIST_SQL = """
SELECT CAST(userId AS BIGINT) AS user_id, sessionId AS session_id, itemInSession AS item_in_session,
       arg_max_null(artist, ts) AS artist, arg_max_null(song, ts) AS song,
       arg_max_null(firstName, ts) AS first_name, arg_max_null(lastName, ts) AS last_name
FROM activity_log WHERE artist IS NOT NULL AND artist <> '' AND userId <> '' GROUP BY 1, 2, 3
"""

SONG_LISTENERS_SQL = """
SELECT song, CAST(userId AS BIGINT) AS user_id, arg_max_null(artist, ts) AS artist,
       arg_max_null(firstName, ts) AS first_name, arg_max_null(lastName, ts) AS last_name
FROM activity_log WHERE artist IS NOT NULL AND artist <> '' AND userId <> '' GROUP BY 1, 2
"""


# Candidate keys of the keyed event tables: (name, partition key, clustering).
CANDIDATE_KEYS = [
    ("session_item", ["sessionId"], ["itemInSession"]),
    ("user_session_item", ["userId", "sessionId"], ["itemInSession"]),
    ("song_user", ["song"], ["userId"]),
]


def key_profile_from(log: DataFrame) -> DataFrame:
    """Overwrite and spread figures of every candidate key over events naming an artist."""
    rows = with_artist(log)
    parts = [key_profile(rows, part, clus).select(F.lit(name).alias("candidate"), "*")
             for name, part, clus in CANDIDATE_KEYS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("candidate", "input_rows", "distinct_keys", "overwritten", "partitions", "max_partition_rows")


def key_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each candidate key: rows it would overwrite and how evenly it spreads rows."""
    return key_profile_from(read_log(spark, data_dir))


def _profile_sql(name: str, part: list[str], clus: list[str]) -> str:
    key = ", ".join(part + clus)
    p = ", ".join(part)
    return f"""
SELECT '{name}' AS candidate, sum(n) AS input_rows, sum(k) AS distinct_keys, sum(n) - sum(k) AS overwritten,
       count(*) AS partitions, max(n) AS max_partition_rows
FROM (SELECT {p}, sum(n) AS n, count(*) AS k FROM (
        SELECT {key}, count(*) AS n FROM activity_log WHERE artist IS NOT NULL AND artist <> '' GROUP BY ALL)
      GROUP BY ALL)"""


KEY_PROFILE_SQL = " UNION ALL ".join(_profile_sql(n, p, c) for n, p, c in CANDIDATE_KEYS)


def longest_artist_list(table: DataFrame) -> DataFrame:
    """From songs keyed by artist: those of the artist with most songs (the first by name of equals), with
    their position in (year, song_id) order."""
    per_artist = table.groupBy("artist_name").agg(F.count(F.lit(1)).alias("_songs"))
    chosen = top_k(per_artist, 1, [F.col("_songs").desc(), F.col("artist_name").asc()], rank_col=None).first()
    picked = key_prefix_lookup(table, [], artist_name=chosen["artist_name"] if chosen else None)
    # Positions are dense ids over the chosen artist's songs, numbered across
    # range partitions rather than in one task.
    ranked = dense_ids(picked, ["year", "song_id"], "pos")
    return ranked.select(F.col("pos").cast("int").alias("pos"), "artist_name", "year", "song_id", "title", "duration")


def artist_song_lookup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Songs of the artist with the most songs, looked up in a table keyed by artist."""
    out = out_dir or scratch_dir(spark, "artist_song_lookup")
    songs = read_catalog(spark, data_dir).select("artist_name", "year", "song_id", "title",
                                                 F.col("duration").cast(DURATION).alias("duration")).distinct()
    return longest_artist_list(write_keyed_table(songs, _table_name("artist_songs"), ["artist_name"], ["year", "song_id"], out))


ARTIST_SONG_LOOKUP_SQL = """
WITH s AS (SELECT DISTINCT artist_name, year, song_id, title, CAST(duration AS DECIMAL(15,5)) AS duration
           FROM song_catalog),
a AS (SELECT artist_name FROM s GROUP BY artist_name ORDER BY count(*) DESC, artist_name LIMIT 1)
SELECT CAST(row_number() OVER (ORDER BY year, song_id) AS INTEGER) AS pos, artist_name, year, song_id, title, duration
FROM s WHERE artist_name IN (SELECT artist_name FROM a)
"""

# One keyed copy of the catalog per question: (table, partition key, clustering).
CATALOG_LAYOUTS = [
    ("songs_by_year", ["year"], ["artist_name", "song_id"]),
    ("songs_by_artist", ["artist_name"], ["year", "song_id"]),
    ("songs_by_title", ["title"], ["artist_name", "song_id"]),
]


def catalog_query_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the catalog once per question, keyed for it; report each table's size.

    The distinct songs are computed once and checkpointed, and each layout is
    written from that copy.
    """
    out = out_dir or scratch_dir(spark, "catalog_query_tables")
    songs = (read_catalog(spark, data_dir)
             .select("song_id", "title", "artist_id", "artist_name", "year",
                     F.col("duration").cast(DURATION).alias("duration")).distinct())
    checkpoint_root(spark)
    songs = songs.checkpoint(eager=True)
    written = {}
    for name, part, clus in CATALOG_LAYOUTS:
        rows = keyed_rows(songs, part, clus, ["song_id"])
        written[name] = write_keyed_table(rows, _table_name(name), part, clus, f"{out}/{name}")
    return table_counts(written)


CATALOG_QUERY_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(DISTINCT song_id) AS row_count FROM song_catalog"
    for n, _, _ in CATALOG_LAYOUTS)


def event_table_consolidation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the event rows naming an artist into one eleven-column event table,
    written as CSV with a header and every field quoted, and read back with the
    declared types."""
    out = out_dir or scratch_dir(spark, "event_table_consolidation")
    log = read_log(spark, data_dir)
    events = with_artist(log).select(*EVENT_COLUMNS)
    path = f"{out}/event_data"
    write_csv(events, path, quote_all=True, keep_nulls=True)
    return read_csv_typed(spark, path, events.schema, header=True, multiline=True, keep_nulls=True)


EVENT_TABLE_CONSOLIDATION_SQL = f"""
SELECT {", ".join(EVENT_COLUMNS)} FROM activity_log WHERE artist IS NOT NULL AND artist <> ''
"""
