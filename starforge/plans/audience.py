"""What listeners play next, and which of them leave."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.columns import map_to_columns
from starforge.functions.time import epoch_to_timestamp
from starforge.operators.ids import dense_ids
from starforge.plans.listening import identified, plays, read_log, user_number
from starforge.session import checkpoint_root
from starforge.sources.files import sql_over_views

CANCEL_PAGE = "Cancel"
CANCELLED_PAGE = "Cancellation Confirmation"

# Columns of the churn table by the page that they count.
PAGE_COLUMNS = {"NextSong": "plays", "Roll Advert": "adverts", "Thumbs Up": "thumbs_up", "Thumbs Down": "thumbs_down",
                "Add to Playlist": "playlist_adds", "Add Friend": "friend_adds", "Help": "help_visits", "Error": "errors"}


def followers(log: DataFrame) -> DataFrame:
    """``song``, ``artist``, ``next_song``, ``next_artist`` and ``times``: how often a play of one directly follows the other.

    Plays are numbered over all sessions and joined to the one before by number, so a session's length
    doesn't matter.
    """
    songs = plays(log).where(F.col("song").isNotNull() & F.col("artist").isNotNull())
    order = ["sessionId", "ts", "itemInSession", "artist", "song"]
    placed = dense_ids(songs.select(*order).distinct(), order, "place").select("place", "sessionId", "song", "artist")
    behind = placed.select((F.col("place") - 1).alias("place"), "sessionId", F.col("song").alias("next_song"), F.col("artist").alias("next_artist"))
    return (placed.join(behind, ["place", "sessionId"]).where("song <> next_song OR artist <> next_artist")
            .groupBy("song", "artist", "next_song", "next_artist").agg(F.count("*").alias("times")))


# One more song for each queue: the most frequent follower of its last one that is neither in it nor its start.
NEXT_IN_QUEUE = """
SELECT q.song, q.artist, array_append(q.queue, get(filter(f.best, b ->
    NOT (b.next_song = q.song AND b.next_artist = q.artist)
    AND NOT exists(q.queue, s -> s.next_song = b.next_song AND s.next_artist = b.next_artist)), 0)) AS queue
FROM song_queues q LEFT JOIN song_followers f
  ON f.song = element_at(q.queue, -1).next_song AND f.artist = element_at(q.queue, -1).next_artist
"""


def song_queues_from(log: DataFrame, steps: int = 10) -> DataFrame:
    """For every song that another follows a queue of up to ``steps`` songs, each the most frequent follower of the one before.

    The starting song and songs already queued are passed over; ties go to the lower artist, then song.  A
    queue passes over ``steps`` songs at most, so one follower more of each song is all that is kept.
    """
    best = Window.partitionBy("song", "artist").orderBy(F.desc("times"), "next_artist", "next_song")
    entry = F.struct("place", "next_song", "next_artist", "times")
    following = (followers(log).withColumn("place", F.row_number().over(best)).where(F.col("place") <= steps + 1)
                 .groupBy("song", "artist").agg(F.sort_array(F.collect_list(entry)).alias("best"))).checkpoint()
    queues = following.select("song", "artist", F.slice("best", 1, 1).alias("queue"))
    for _ in range(steps - 1):
        queues = sql_over_views(log.sparkSession, NEXT_IN_QUEUE, song_queues=queues, song_followers=following)
    songs = queues.select("song", "artist", F.posexplode(F.filter("queue", lambda s: s.isNotNull())).alias("step", "next"))
    return songs.select("song", "artist", (F.col("step") + 1).alias("step"), "next.next_song", "next.next_artist", "next.times")


def song_queues(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every song up to ten songs to play next, by what listeners play directly after each other."""
    return song_queues_from(read_log(spark, data_dir))


SONG_QUEUES_SQL = """
WITH RECURSIVE p AS (
  SELECT DISTINCT sessionId, ts, itemInSession, artist, song FROM activity_log
  WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL),
n AS (
  SELECT song, artist, lead(song) OVER w AS next_song, lead(artist) OVER w AS next_artist FROM p
  WINDOW w AS (PARTITION BY sessionId ORDER BY ts, itemInSession, artist, song)),
f AS (
  SELECT song, artist, next_song, next_artist, count(*) AS times FROM n
  WHERE next_song IS NOT NULL AND (next_song <> song OR next_artist <> artist) GROUP BY ALL),
q AS (
  SELECT song, artist, 1 AS step, next_song, next_artist, times, [[song, artist], [next_song, next_artist]] AS seen FROM f
  QUALIFY row_number() OVER (PARTITION BY song, artist ORDER BY times DESC, next_artist, next_song) = 1
  UNION ALL
  SELECT * FROM (
    SELECT q.song, q.artist, q.step + 1, f.next_song, f.next_artist, f.times, list_append(q.seen, [f.next_song, f.next_artist])
    FROM q JOIN f ON f.song = q.next_song AND f.artist = q.next_artist
    WHERE q.step < 10 AND NOT list_contains(q.seen, [f.next_song, f.next_artist])
    QUALIFY row_number() OVER (PARTITION BY q.song, q.artist ORDER BY f.times DESC, f.next_artist, f.next_song) = 1))
SELECT song, artist, step, next_song, next_artist, times FROM q
"""


def churn_features_from(log: DataFrame) -> DataFrame:
    """One row per identified user: whether they ``churned`` and counts of what they did before.

    Repeated rows count once.  Visits to the cancel page, and whatever a user did from the confirmed
    cancellation on, are left out, so that no count gives the answer away.  Page counts are gathered in one
    map per user, of which ``PAGE_COLUMNS`` become columns.
    """
    left = F.min(F.when(F.col("page") == CANCELLED_PAGE, F.col("ts"))).alias("left_at")
    # Repeats don't change the earliest time, so only the counts need the whole rows told apart.
    users = identified(log).groupBy(user_number().alias("user_id")).agg(left)
    events = identified(log).distinct().select(user_number().alias("user_id"), "page", "sessionId", "ts")
    before = F.col("left_at").isNull() | (F.col("ts") < F.col("left_at"))
    day = F.to_date(epoch_to_timestamp("ts", "ms"))
    visits = (events.join(users, "user_id").where(before & ~F.col("page").eqNullSafe(F.lit(CANCEL_PAGE)))
              .groupBy("user_id", "sessionId", day.alias("day"), "page").agg(F.count("*").alias("n")))
    checkpoint_root(log.sparkSession)
    visits = visits.checkpoint()  # small, and read twice below
    spans = visits.groupBy("user_id").agg(F.sum("n").alias("events"), F.count_distinct("sessionId").alias("sessions"),
                                          F.count_distinct("day").alias("active_days"))
    pages = (visits.where(F.col("page").isNotNull()).groupBy("user_id", "page").agg(F.sum("n").alias("n"))
             .groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct("page", "n"))).alias("pages")))
    found = users.join(spans, "user_id", "left").join(pages, "user_id", "left").withColumn("churned", F.col("left_at").isNotNull())
    counts = ["events", "sessions", "active_days"]
    wide = map_to_columns(found, "pages", list(PAGE_COLUMNS), ["user_id", "churned", *counts]).withColumnsRenamed(PAGE_COLUMNS)
    return wide.na.fill(0, [*counts, *PAGE_COLUMNS.values()])


def churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each user did until they cancelled, or until now, to learn from it who leaves."""
    return churn_features_from(read_log(spark, data_dir))


CHURN_FEATURES_SQL = f"""
WITH e AS (SELECT *, min(CASE WHEN page = '{CANCELLED_PAGE}' THEN ts END) OVER (PARTITION BY userId) AS left_at
           FROM (SELECT DISTINCT * FROM activity_log WHERE userId <> '')),
k AS (SELECT *, page <> '{CANCEL_PAGE}' AND (left_at IS NULL OR ts < left_at) AS kept FROM e)
SELECT CAST(userId AS BIGINT) AS user_id, bool_or(left_at IS NOT NULL) AS churned, count(*) FILTER (kept) AS events,
  count(DISTINCT sessionId) FILTER (kept) AS sessions, count(DISTINCT ts // 86400000) FILTER (kept) AS active_days,
  {", ".join(f"count(*) FILTER (kept AND page = '{page}') AS {name}" for page, name in PAGE_COLUMNS.items())}
FROM k GROUP BY userId
"""
