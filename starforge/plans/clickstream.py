"""Clickstream analytics over the raw listening log.

Per-user phase and period labels use ``operators.windows.markers_at_or_after``,
which splits each user's timeline into time buckets so that a user holding a
large share of all events is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.time import epoch_to_timestamp
from starforge.operators.aggregates import count_distinct_by, describe_columns, null_counts
from starforge.operators.dedupe import latest_per_key
from starforge.operators.ids import dense_ids
from starforge.operators.joins import not_in
from starforge.operators.topk import top_k
from starforge.operators.windows import markers_at_or_after
from starforge.plans.listening import PLAY_ORDER, identified, plays, read_catalog, read_log, user_number
from starforge.session import default_partitions, scratch_dir
from starforge.sources.files import write_parquet

HOME_PAGE = "Home"
DOWNGRADE_PAGE = "Submit Downgrade"


def plays_by_hour_from(log: DataFrame) -> DataFrame:
    """Plays per UTC hour of day of a log, in hour order."""
    hours = plays(log).select(F.hour(epoch_to_timestamp("ts", "ms")).alias("hour"))
    return hours.groupBy("hour").agg(F.count(F.lit(1)).alias("plays")).orderBy("hour")


def plays_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per UTC hour of day, in hour order."""
    return plays_by_hour_from(read_log(spark, data_dir))


PLAYS_BY_HOUR_SQL = """
SELECT CAST(hour(make_timestamp(ts * 1000)) AS INTEGER) AS hour, count(*) AS plays
FROM activity_log WHERE page = 'NextSong' GROUP BY 1 ORDER BY 1
"""


def anonymous_page_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page of the log, and whether the anonymous user ('' id) visited it."""
    log = read_log(spark, data_dir).where(F.col("page").isNotNull())
    return log.groupBy("page").agg(
        F.bool_or(F.coalesce(F.col("userId") == F.lit(""), F.lit(False))).alias("visited_by_anonymous"))


ANONYMOUS_PAGE_COVERAGE_SQL = """
SELECT page, bool_or(coalesce(userId = '', false)) AS visited_by_anonymous
FROM activity_log WHERE page IS NOT NULL GROUP BY page
"""


def unvisited_pages(spark: SparkSession, data_dir: str, user_id: str = "") -> DataFrame:
    """Pages of the log that a user, by default the anonymous one, is known never to have visited.

    SQL's rule for NOT IN holds: a visit whose page is NULL could have been to any page, so no page is
    known to be unvisited then.
    """
    log = read_log(spark, data_dir)
    pages = log.select("page").distinct()
    return not_in(pages, "page", log.where(F.col("userId") == user_id), "page")


UNVISITED_PAGES_SQL = """
SELECT DISTINCT page FROM activity_log WHERE page NOT IN (SELECT page FROM activity_log WHERE userId = '')
"""


def most_played_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """The artist with the most plays (ties: smallest name); no row without plays."""
    p = plays(read_log(spark, data_dir)).where(F.col("artist").isNotNull())
    counts = p.groupBy("artist").agg(F.count(F.lit(1)).alias("plays"))
    return top_k(counts, 1, [F.col("plays").desc(), F.col("artist").asc()], rank_col=None)


MOST_PLAYED_ARTIST_SQL = """
SELECT artist, count(*) AS plays FROM activity_log
WHERE page = 'NextSong' AND artist IS NOT NULL GROUP BY artist ORDER BY plays DESC, artist LIMIT 1
"""


def _home_and_plays(log: DataFrame) -> DataFrame:
    return log.where(F.col("page").isin("NextSong", HOME_PAGE))


def songs_between_home_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean number of plays per (user, period between home-page visits).

    A row's period is the number of home visits of the same user at or after
    its time, so a play and a visit at the same instant share a period.
    Periods without plays do not count.
    """
    rows = _home_and_plays(read_log(spark, data_dir)).select("userId", "ts", "page")
    labelled = markers_at_or_after(rows, ["userId"], "ts", F.col("page") == F.lit(HOME_PAGE), "period")
    per_period = (labelled.where(F.col("page") == F.lit("NextSong"))
                  .groupBy("userId", "period").agg(F.count(F.lit(1)).alias("n")))
    return per_period.agg(F.avg("n").cast("double").alias("avg_plays"))


SONGS_BETWEEN_HOME_VISITS_SQL = """
WITH r AS (SELECT userId, ts, page,
                  sum(CASE WHEN page = 'Home' THEN 1 ELSE 0 END)
                    OVER (PARTITION BY userId ORDER BY ts DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                    AS period
           FROM activity_log WHERE page IN ('NextSong', 'Home'))
SELECT avg(n)::DOUBLE AS avg_plays FROM (
  SELECT userId, period, count(*) AS n FROM r WHERE page = 'NextSong' GROUP BY 1, 2)
"""


def downgrade_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each identified user's events labelled with their phase: the number of
    downgrade submissions at or after the event (0 after the last one)."""
    rows = identified(read_log(spark, data_dir)).select(
        "userId", "ts", "sessionId", "itemInSession", "page", "level")
    labelled = markers_at_or_after(rows, ["userId"], "ts", F.col("page") == F.lit(DOWNGRADE_PAGE), "phase")
    return labelled.select(F.col("userId").alias("user_id"), "ts", F.col("sessionId").alias("session_id"),
                           F.col("itemInSession").alias("item_in_session"), "page", "level", "phase")


DOWNGRADE_PHASES_SQL = """
SELECT userId AS user_id, ts, sessionId AS session_id, itemInSession AS item_in_session, page, level,
       sum(CASE WHEN page = 'Submit Downgrade' THEN 1 ELSE 0 END)
         OVER (PARTITION BY userId ORDER BY ts DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS phase
FROM activity_log WHERE userId <> ''
"""


def home_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song and home-page events numbered by home visits counted row by row
    from the newest, with the mean plays per (user, period) on every row."""
    rows = _home_and_plays(read_log(spark, data_dir)).select("userId", "ts", "sessionId", "itemInSession", "page")
    labelled = markers_at_or_after(rows, ["userId"], "ts", F.col("page") == F.lit(HOME_PAGE), "period",
                                   tie_break=["sessionId", "itemInSession"])
    path = f"{scratch_dir(spark, 'home_periods')}/labelled"  # read for the mean and for the rows
    write_parquet(labelled, path)
    labelled = spark.read.parquet(path)
    per_period = (labelled.where(F.col("page") == F.lit("NextSong"))
                  .groupBy("userId", "period").agg(F.count(F.lit(1)).alias("n")))
    # The overall mean, evaluated once as a scalar subquery.
    mean = per_period.agg(F.avg("n").cast("double")).scalar()
    return labelled.select(F.col("userId").alias("user_id"), "ts", "page", "period", mean.alias("avg_plays"))


HOME_PERIODS_SQL = """
WITH r AS (SELECT userId, ts, page,
                  sum(CASE WHEN page = 'Home' THEN 1 ELSE 0 END)
                    OVER (PARTITION BY userId ORDER BY ts DESC, sessionId DESC, itemInSession DESC
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period
           FROM activity_log WHERE page IN ('NextSong', 'Home')),
m AS (SELECT avg(n)::DOUBLE AS avg_plays FROM (
        SELECT userId, period, count(*) AS n FROM r WHERE page = 'NextSong' GROUP BY 1, 2))
SELECT userId AS user_id, ts, page, period, avg_plays FROM r, m
"""


def log_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs per column of the raw log (empty strings and NaN are values)."""
    return null_counts(read_log(spark, data_dir))


LOG_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count FROM activity_log"
    for c in ["artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level",
              "location", "method", "page", "registration", "sessionId", "song", "status", "ts",
              "userAgent", "userId"])


def length_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of play lengths."""
    p = plays(read_log(spark, data_dir)).where(F.col("length").isNotNull())
    return describe_columns(p, "length")


LENGTH_SUMMARY_SQL = """
SELECT count(length) AS n, avg(length) AS mean, stddev_samp(length) AS stddev,
       min(length) AS min_length, max(length) AS max_length
FROM activity_log WHERE page = 'NextSong' AND length IS NOT NULL
"""


def latest_event_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest event of each identified user."""
    rows = identified(read_log(spark, data_dir)).select("userId", *PLAY_ORDER, "page", "level")
    latest = latest_per_key(rows, ["userId"], PLAY_ORDER)
    return latest.select(F.col("userId").alias("user_id"), "ts", F.col("sessionId").alias("session_id"),
                         F.col("itemInSession").alias("item_in_session"), "page", "level")


LATEST_EVENT_PER_USER_SQL = """
SELECT userId AS user_id, max(ts) AS ts,
       arg_max_null(sessionId, (ts, sessionId, itemInSession)) AS session_id,
       arg_max_null(itemInSession, (ts, sessionId, itemInSession)) AS item_in_session,
       arg_max_null(page, (ts, sessionId, itemInSession)) AS page,
       arg_max_null(level, (ts, sessionId, itemInSession)) AS level
FROM activity_log WHERE userId <> '' GROUP BY userId
"""


def valid_user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with an identified user and a session (NULL and '' ids dropped)."""
    log = read_log(spark, data_dir)
    return log.where(F.col("userId").isNotNull() & F.col("sessionId").isNotNull() & (F.col("userId") != F.lit("")))


VALID_USER_EVENTS_SQL = """
SELECT * FROM activity_log WHERE userId IS NOT NULL AND sessionId IS NOT NULL AND userId <> ''
"""


def distinct_users_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct user ids per gender value, NULL gender as its own group."""
    return count_distinct_by(read_log(spark, data_dir), ["gender"], "userId", "users")


DISTINCT_USERS_BY_GENDER_SQL = """
SELECT gender, count(DISTINCT userId) AS users FROM activity_log GROUP BY gender
"""


def title_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per lower-cased title (only letter case is folded)."""
    p = plays(read_log(spark, data_dir)).where(F.col("song").isNotNull())
    return p.groupBy(F.lower("song").alias("title")).agg(F.count(F.lit(1)).alias("plays"))


TITLE_PLAY_COUNTS_SQL = """
SELECT lower(song) AS title, count(*) AS plays FROM activity_log
WHERE page = 'NextSong' AND song IS NOT NULL GROUP BY 1
"""

# Sketch size for approximate distinct listeners: 2^12 registers, about 1.6 %
# standard error; small groups are counted in the sketch's list mode, where two
# users in some millions look alike.
LISTENER_SKETCH_LG_K = 12
SMALL_GROUP = 100


def approx_song_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct listeners per (song, artist) from mergeable HLL sketches.

    The sketches could be stored per day and merged later; here they are
    estimated directly.  A small group takes the greater count of two sketches
    with different hashes, since users that look alike to both are as good as
    impossible.
    """
    p = identified(plays(read_log(spark, data_dir))).where(F.col("song").isNotNull() & F.col("artist").isNotNull())
    sketches = p.groupBy("song", "artist").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("userId", LISTENER_SKETCH_LG_K)).alias("one"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("#"), "userId"), LISTENER_SKETCH_LG_K)).alias("two"))
    count = F.when(F.greatest("one", "two") <= SMALL_GROUP, F.greatest("one", "two")).otherwise(F.col("one"))
    return sketches.select("song", "artist", count.cast("double").alias("listeners"))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: logged events, plays and distinct identified users.

    Distinct users are counted from (day, user) pairs aggregated first, so a
    user with very many events is combined on the map side.
    """
    log = read_log(spark, data_dir).select(
        F.to_date(epoch_to_timestamp("ts", "ms")).alias("day"), "userId",
        F.when(F.col("page") == F.lit("NextSong"), 1).otherwise(0).alias("_play"))
    per_user = log.groupBy("day", "userId").agg(F.count(F.lit(1)).alias("_events"), F.sum("_play").alias("_plays"))
    return per_user.groupBy("day").agg(
        F.count(F.when(F.col("userId") != F.lit(""), F.col("userId"))).alias("users"),
        F.sum("_events").cast("long").alias("events"),
        F.sum("_plays").cast("long").alias("plays"))


DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, count(DISTINCT userId) FILTER (WHERE userId <> '') AS users,
       count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM activity_log GROUP BY 1
"""


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per identified user's session: first and last event time, the
    span in milliseconds, the number of events and of plays."""
    rows = identified(read_log(spark, data_dir))
    out = rows.groupBy(F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("page") == F.lit("NextSong")).alias("plays"))
    return out.withColumn("span_ms", F.col("last_ts") - F.col("first_ts"))


SESSION_SUMMARY_SQL = """
SELECT userId AS user_id, sessionId AS session_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays, max(ts) - min(ts) AS span_ms
FROM activity_log WHERE userId <> '' GROUP BY 1, 2
"""


def _level_changes(rows: DataFrame, *keys: str) -> DataFrame:
    """Of each key's plays in order, those whose level differs from the play before."""
    order = Window.partitionBy(*keys).orderBy(*PLAY_ORDER, "level")
    changed = F.lag(F.lit(1)).over(order).isNull() | ~F.lag("level").over(order).eqNullSafe(F.col("level"))
    return rows.withColumn("_changed", changed).where("_changed").drop("_changed")


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unbroken period of a user on one subscription level, numbered from the oldest.

    Plays are first reduced to the changes within each day, so a very active
    user's log is never sorted in one task.
    """
    rows = identified(plays(read_log(spark, data_dir))).select(
        user_number().alias("user_id"), *PLAY_ORDER, "level", F.to_date(epoch_to_timestamp("ts", "ms")).alias("_day"))
    changes = _level_changes(_level_changes(rows, "user_id", "_day"), "user_id")
    order = Window.partitionBy("user_id").orderBy(*PLAY_ORDER, "level")
    start = epoch_to_timestamp("ts", "ms")
    return changes.select("user_id", F.row_number().over(order).alias("version"), "level", start.alias("valid_from"),
                          F.lead(start).over(order).alias("valid_to"), F.lead(F.lit(1)).over(order).isNull().alias("is_current"))


USER_LEVEL_HISTORY_SQL = """
WITH p AS (SELECT DISTINCT CAST(userId AS BIGINT) AS user_id, ts, sessionId, itemInSession, level
           FROM activity_log WHERE page = 'NextSong' AND userId <> ''),
c AS (SELECT *, lag(level) OVER (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession, level) AS before FROM p),
r AS (SELECT * FROM c WHERE before IS DISTINCT FROM level)
SELECT user_id, CAST(row_number() OVER w AS INTEGER) AS version, level, make_timestamp(ts * 1000) AS valid_from,
       make_timestamp(lead(ts) OVER w * 1000) AS valid_to, lead(ts) OVER w IS NULL AS is_current
FROM r WINDOW w AS (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession, level)
"""


def listener_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the listeners who began in a week (from Monday), how many play in each week since."""
    week = F.date_trunc("week", epoch_to_timestamp("ts", "ms")).cast("date")
    active = identified(plays(read_log(spark, data_dir))).select(user_number().alias("user_id"), week.alias("week")).distinct()
    began = active.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    seen = active.join(began, "user_id").groupBy(
        "cohort_week", F.floor(F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_since")).agg(F.count("*").alias("n"))
    newest = active.agg(F.max("week")).scalar()
    # One row per week in which someone began.
    cohorts = began.groupBy("cohort_week").agg(F.count("*").alias("users"))
    weeks = F.sequence(F.lit(0), F.floor(F.date_diff(newest, "cohort_week") / 7).cast("int"))
    grid = cohorts.select("cohort_week", "users", F.explode(weeks).alias("weeks_since"))
    count = F.coalesce("n", F.lit(0))
    return grid.join(seen, ["cohort_week", "weeks_since"], "left").select(
        "cohort_week", "weeks_since", "users", count.alias("active_users"), (count / F.col("users")).alias("retention"))


LISTENER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT CAST(userId AS BIGINT) AS u, CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS w
           FROM activity_log WHERE page = 'NextSong' AND userId <> ''),
b AS (SELECT u, min(w) AS c FROM a GROUP BY u),
g AS (SELECT c, n, unnest(range(0, CAST(((SELECT max(w) FROM a) - c) / 7 AS INTEGER) + 1)) AS k
      FROM (SELECT c, count(*) AS n FROM b GROUP BY c)),
s AS (SELECT c, CAST((w - c) / 7 AS INTEGER) AS k, count(*) AS m FROM a JOIN b USING (u) GROUP BY 1, 2)
SELECT g.c AS cohort_week, CAST(g.k AS INTEGER) AS weeks_since, n AS users, coalesce(m, 0) AS active_users,
       coalesce(m, 0) / n AS retention
FROM g LEFT JOIN s ON s.c = g.c AND s.k = g.k
"""


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every title and artist of the catalog or of a play, with its catalog songs and its plays.

    Both sides are stacked and summed rather than joined: a NULL title or artist then equals NULL, and a
    hit song is summed before the shuffle.
    """
    catalog = read_catalog(spark, data_dir).select("title", "artist_name", "song_id").distinct().select(
        "title", "artist_name", F.lit(1).alias("songs"), F.lit(0).alias("plays"))
    played = plays(read_log(spark, data_dir)).select(
        F.col("song").alias("title"), F.col("artist").alias("artist_name"), F.lit(0).alias("songs"), F.lit(1).alias("plays"))
    return catalog.unionByName(played).groupBy("title", "artist_name").agg(
        F.sum("songs").alias("catalog_songs"), F.sum("plays").alias("plays"))


CATALOG_COVERAGE_SQL = """
WITH c AS (SELECT title, artist_name, count(DISTINCT song_id) AS n FROM song_catalog GROUP BY 1, 2),
p AS (SELECT song, artist, count(*) AS n FROM activity_log WHERE page = 'NextSong' GROUP BY 1, 2)
SELECT title, artist_name, c.n AS catalog_songs, coalesce(p.n, 0) AS plays
FROM c LEFT JOIN p ON song IS NOT DISTINCT FROM title AND artist IS NOT DISTINCT FROM artist_name
UNION ALL
SELECT song, artist, 0, n FROM p WHERE NOT EXISTS (
    SELECT 1 FROM c WHERE song IS NOT DISTINCT FROM title AND artist IS NOT DISTINCT FROM artist_name)
"""


def related_songs_from(log: DataFrame, k: int = 10, largest: int = 8, large: int = 1000) -> DataFrame:
    """The ``k`` songs that share most sessions with each song, ties by artist and song.

    Pairs of songs are counted in all sessions but the ``largest`` ones of over ``large`` songs.  What two
    songs share of those follows from the set of them that each occurs in, so it is added to counted
    pairs.  Of a song's other partners only the first ``k`` by shared large sessions and name can rank, and
    these are the same for all songs with the same set.

    Most pairs share a single session.  They are dropped once counted, before any sorting: of them only the
    first by name in a session can rank, and only for songs with fewer than ``k`` better partners.
    """
    played = plays(log).where(F.col("song").isNotNull() & F.col("artist").isNotNull() & F.col("sessionId").isNotNull())
    played = played.select("sessionId", "artist", "song").distinct()
    # Numbers in the order of names: ties need no names.
    songs = dense_ids(played.select("artist", "song").distinct(), ["artist", "song"], "id")
    path = scratch_dir(log.sparkSession, "related-songs")
    write_parquet(played.join(songs, ["artist", "song"]).select("sessionId", "id"), path)
    played = log.sparkSession.read.schema("sessionId bigint, id bigint").parquet(path)
    sizes = played.groupBy("sessionId").count().where(F.col("count") > large)
    apart = [r.sessionId for r in sizes.orderBy(F.desc("count"), "sessionId").limit(largest).collect()]

    bit = F.lit(0)
    for i, session in enumerate(apart):
        bit = F.when(F.col("sessionId") == session, 1 << i).otherwise(bit)
    sets = played.where(F.col("sessionId").isin(apart)).groupBy("id").agg(F.bit_or(bit).alias("in_large"))
    shared = F.bit_count(F.col("in_large").bitwiseAND(F.col("other_in_large")))
    rest = played.where(~F.col("sessionId").isin(apart)).join(sets, "id", "left").select(
        "sessionId", "id", F.coalesce("in_large", F.lit(0)).alias("in_large"))
    # A given number, as Spark would merge partitions by the plays in them, not by the pairs to come.
    dealt = rest.repartition(default_partitions(log.sparkSession), "sessionId")
    other = dealt.select("sessionId", F.col("id").alias("other"), F.col("in_large").alias("other_in_large"))
    counted = (dealt.join(other, "sessionId").where(F.col("id") < F.col("other"))
               .groupBy("id", "other", "in_large", "other_in_large").agg(F.count("*").alias("n"))
               .select("id", "other", (F.col("n") + shared).alias("sessions")).where(F.col("sessions") > 1))
    both_ways = F.explode(F.array(F.struct("id", "other"), F.struct(F.col("other").alias("id"), F.col("id").alias("other"))))
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("sessions"), "other"))
    write_parquet(counted.select(both_ways.alias("pair"), "sessions").select("pair.*", "sessions")
                  .withColumn("rank", rank).where(F.col("rank") <= k), f"{path}-counted")
    counted = log.sparkSession.read.schema("id bigint, other bigint, sessions bigint, rank int").parquet(f"{path}-counted")

    # One more than k, as a song may be among the first itself.
    in_session = F.row_number().over(Window.partitionBy("sessionId").orderBy("id"))
    first = rest.withColumn("place", in_session).where(F.col("place") <= k + 1).select("sessionId", F.col("id").alias("other"))
    once = (rest.join(counted.where(F.col("rank") == k), "id", "left_anti").join(first, "sessionId")
            .where(F.col("id") != F.col("other")).select("id", "other", F.lit(1).cast("long").alias("sessions")))

    # One more than k, as a song may be among the first itself.  There are under 2 ** largest sets.
    by_name = F.row_number().over(Window.partitionBy("in_large").orderBy("id"))
    first = sets.withColumn("place", by_name).where(F.col("place") <= k + 1).select(
        F.col("id").alias("other"), F.col("in_large").alias("other_in_large"))
    by_shared = F.row_number().over(Window.partitionBy("in_large").orderBy(F.desc("sessions"), "other"))
    partners = (sets.select("in_large").distinct().join(F.broadcast(first), shared > 0)
                .select("in_large", "other", shared.cast("long").alias("sessions"))
                .withColumn("place", by_shared).where(F.col("place") <= k + 1).drop("place"))
    uncounted = sets.join(F.broadcast(partners), "in_large").where(F.col("id") != F.col("other")).select("id", "other", "sessions")

    # A partner may be both counted and among the first; its counted number is the larger or the same.
    found = counted.drop("rank").unionByName(once)
    pairs = (found.unionByName(uncounted) if apart else found).groupBy("id", "other").agg(F.max("sessions").alias("sessions"))
    best = pairs.withColumn("rank", rank).where(F.col("rank") <= k)
    related = songs.select(F.col("id").alias("other"), F.col("song").alias("related_song"), F.col("artist").alias("related_artist"))
    return best.join(songs, "id").join(related, "other").select(
        "song", "artist", F.col("rank").cast("int").alias("rank"), "related_song", "related_artist", "sessions")


def related_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each song the ten songs most often played in the same sessions."""
    return related_songs_from(read_log(spark, data_dir))


RELATED_SONGS_SQL = """
WITH p AS (SELECT DISTINCT sessionId, song, artist FROM activity_log
           WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL),
n AS (SELECT a.song, a.artist, b.song AS related_song, b.artist AS related_artist, count(*) AS sessions
      FROM p a JOIN p b ON a.sessionId = b.sessionId AND (a.song <> b.song OR a.artist <> b.artist) GROUP BY ALL)
SELECT song, artist, CAST(row_number() OVER w AS INTEGER) AS rank, related_song, related_artist, sessions
FROM n WINDOW w AS (PARTITION BY song, artist ORDER BY sessions DESC, related_artist, related_song)
QUALIFY rank <= 10
"""
