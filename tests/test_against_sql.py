"""Every query that SQL can state exactly, compared with a SQL statement of the same result, run in DuckDB.

Each query runs on the small scale folder and on the odd-rows folder.  Rows are
compared as multisets, floats to six places.  Queries that let any
of several tied rows win are checked tie-aware on the odd rows instead (see
``test_tied_rows``).
"""

from __future__ import annotations

import pytest

from rows import as_bag
from starforge.plans import ( listening, rental,
                             text)

# Keep the newest (or first) row per key, any of several fully tied rows.
TIE_PRONE = {"session_library", "user_session_playlist", "song_listeners", "insert_ignore_users",
             "build_users_latest", "latest_event_per_user", "upsert_user_level"}


# All rows that may win under each tie-prone query: every row that is
# best by the query's order within its key.  ``key`` counts the leading
# key columns of the query's output.
_PLAY_ORDER = "ts, sessionId, itemInSession"
TIE_CANDIDATES = {
    "session_library": (2, """
        SELECT sessionId, itemInSession, artist, song, CAST(length AS DECIMAL(15,5)) FROM activity_log
        WHERE artist IS NOT NULL AND artist <> ''
        QUALIFY rank() OVER (PARTITION BY sessionId, itemInSession ORDER BY ts DESC) = 1"""),
    "user_session_playlist": (3, """
        SELECT TRY_CAST(userId AS BIGINT), sessionId, itemInSession, artist, song, firstName, lastName
        FROM activity_log WHERE artist IS NOT NULL AND artist <> '' AND userId <> ''
        QUALIFY rank() OVER (PARTITION BY userId, sessionId, itemInSession ORDER BY ts DESC) = 1"""),
    "song_listeners": (2, """
        SELECT song, TRY_CAST(userId AS BIGINT), artist, firstName, lastName FROM activity_log
        WHERE artist IS NOT NULL AND artist <> '' AND userId <> ''
        QUALIFY rank() OVER (PARTITION BY song, userId ORDER BY ts DESC) = 1"""),
    "insert_ignore_users": (1, f"""
        SELECT TRY_CAST(userId AS BIGINT), firstName, lastName, gender, level FROM activity_log
        WHERE page = 'NextSong' AND userId <> ''
        QUALIFY rank() OVER (PARTITION BY userId ORDER BY {_PLAY_ORDER}) = 1"""),
    "build_users_latest": (1, f"""
        SELECT TRY_CAST(userId AS BIGINT), firstName, lastName, gender, level FROM activity_log
        WHERE page = 'NextSong' AND userId <> ''
        QUALIFY rank() OVER (PARTITION BY userId ORDER BY ts DESC, sessionId DESC, itemInSession DESC) = 1"""),
    "latest_event_per_user": (1, """
        SELECT userId, ts, sessionId, itemInSession, page, level FROM activity_log WHERE userId <> ''
        QUALIFY rank() OVER (PARTITION BY userId ORDER BY ts DESC, sessionId DESC, itemInSession DESC) = 1"""),
}


def test_upsert_user_level_tie_aware(spark, duck, odd_dir):
    """Target users keep their attributes from the target's newest play; every user's
    level follows their newest batch play (any of a fully tied pair)."""
    got = {r[0]: r[1:] for r in as_bag(listening.upsert_user_level(spark, odd_dir).collect())}
    cut = listening.SECOND_BATCH_FROM_MS
    plays = "FROM activity_log WHERE page = 'NextSong' AND userId <> ''"
    newest = "ORDER BY ts DESC, sessionId DESC, itemInSession DESC"
    con = duck(odd_dir)
    target = as_bag(con.rows(f"""SELECT TRY_CAST(userId AS BIGINT), firstName, lastName, gender, level {plays}
        AND ts < {cut} QUALIFY rank() OVER (PARTITION BY userId {newest}) = 1"""))
    batch_first = as_bag(con.rows(f"""SELECT TRY_CAST(userId AS BIGINT), firstName, lastName, gender {plays}
        AND ts >= {cut} QUALIFY rank() OVER (PARTITION BY userId ORDER BY {_PLAY_ORDER}) = 1"""))
    batch_level = as_bag(con.rows(f"""SELECT TRY_CAST(userId AS BIGINT), level {plays}
        AND ts >= {cut} QUALIFY rank() OVER (PARTITION BY userId {newest}) = 1"""))
    target_ids = {r[0] for r in target}
    levels: dict = {}
    for uid, level in batch_level:
        levels.setdefault(uid, set()).add(level)
    assert set(got) == target_ids | {r[0] for r in batch_first}
    for uid, (first, last, gender, level) in got.items():
        if uid in target_ids:
            assert any((first, last, gender) == r[1:4] for r in target if r[0] == uid)
            allowed = levels.get(uid) or {r[4] for r in target if r[0] == uid}
        else:
            assert any((first, last, gender) == r[1:] for r in batch_first if r[0] == uid)
            allowed = levels[uid]
        assert level in allowed
