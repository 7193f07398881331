"""Small hand-built tables with results worked out by hand, and edge cases.

The rows are made up for the tests, but for the ten cells of the month-by-country
cube: they and their totals are published figures of a public sample database.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T
from starforge.functions.time import weekday_of
from starforge.operators.keyed import key_prefix_lookup, keyed_rows
from starforge.operators.topk import top_k
from starforge.plans import listening
from starforge.plans.weblog import parse_access_log
from starforge.schemas import ACTIVITY_LOG
from starforge.sources.staging import stage_json


def _sales(spark):
    return spark.createDataFrame([
        (1, "Ines", "Paulo", 2011, ["Tin Harbour", "Low Lamps"], 27),
        (2, "Kofi", "Paulo", 2011, ["Slow Orchard"], 13),
        (3, "Mira", "Greta", 2022, ["Night Ferry", "Salt Roads"], 31),
    ], "id int, customer_name string, cashier_name string, year int, purchased_albums array<string>, "
       "amount_spent int")


ALBUMS = [(1, 2003, "Vela Trio", "Night Ferry", "Porto"), (2, 1998, "Vela Trio", "Slow Orchard", "Ghent"),
          (3, 1998, "Odd Pilots", "Low Lamps", "Turku"), (4, 2001, "Marrow", "Marrow", "Leeds"),
          (5, 2003, "Zinc Choir", "Salt Roads", "Bergen")]


def test_album_library_keys_keep_the_last_write_and_look_up_in_clustering_order(spark):
    df = spark.createDataFrame(ALBUMS, "seq int, year int, artist_name string, album_name string, city string")
    cases = [
        (["year"], [], {"year": 1998}, 3, [3]),
        (["year"], ["album_name"], {"year": 1998}, 5, [3, 2]),
        (["year"], ["artist_name"], {"year": 2003}, 5, [1, 5]),
        (["artist_name"], ["year"], {"artist_name": "Vela Trio"}, 5, [2, 1]),
        (["album_name"], ["artist_name"], {"album_name": "Salt Roads"}, 5, [5]),
        (["year", "artist_name"], ["album_name"], {"year": 2003, "artist_name": "Odd Pilots"}, 5, []),
    ]
    for part, clus, key, kept, want in cases:
        table = keyed_rows(df, part, clus, ["seq"])
        assert table.count() == kept
        assert [r.seq for r in key_prefix_lookup(table, clus, **key).collect()] == want
    by_year = keyed_rows(df, ["year"], ["album_name"], ["seq"])
    assert [r.seq for r in key_prefix_lookup(by_year, ["album_name"], descending=True, year=1998).collect()] == [2, 3]
    with pytest.raises(AnalysisException):
        key_prefix_lookup(by_year, ["album_name"], location="Ghent").collect()


CUBE_CELLS = [(1, "Australia", "2364.19"), (1, "Canada", "2460.24"), (2, "Australia", "4895.10"),
              (2, "Canada", "4736.78"), (3, "Australia", "12060.33"), (3, "Canada", "11826.23"),
              (4, "Australia", "14136.07"), (4, "Canada", "14423.39"), (5, "Australia", "271.08"),
              (5, "Canada", "243.10")]


def test_exact_song_match_two_songs_one_title_and_fifth_decimal(spark):
    catalog = spark.createDataFrame([
        ("SOB", "ARB", "Home", "Ann", 200.12345), ("SOA", "ARA", "Home", "Ann", 200.12345),
        ("SOC", "ARC", "Home", "Bo", 200.12345), ("SOD", "ARD", "Away", "Ann", 100.0)],
        "song_id string, artist_id string, title string, artist_name string, duration double")
    plays = spark.createDataFrame([
        (1, "Home", "Ann", 200.12345), (2, "Home", "Ann", 200.12346), (3, "home", "Ann", 200.12345),
        (4, "Gone", "Ann", 1.0)], "itemInSession int, song string, artist string, length double")
    got = {r.itemInSession: (r.song_id, r.artist_id) for r in listening.match_exact(plays, catalog).collect()}
    assert got == {1: ("SOA", "ARA"), 2: (None, None), 3: (None, None), 4: (None, None)}


def _play(ts, level, last, item):
    return ("A", "Logged In", "Ann", "F", item, last, 1.0, level, "X", "PUT", "NextSong", 1.0, 9, "S", 200, ts,
            "agent", "7")


def test_user_free_paid_free_with_a_new_surname(spark):
    log = spark.createDataFrame([_play(1000, "free", "Old", 0), _play(2000, "paid", "Old", 1),
                                 _play(3000, "free", "New", 2)], ACTIVITY_LOG)
    latest = listening.build_users(log, "latest").collect()
    assert [tuple(r) for r in latest] == [(7, "Ann", "New", "F", "free")]
    assert len(listening.build_users(log, "distinct").collect()) == 3
    assert [tuple(r) for r in listening.build_users(log, "first").collect()] == [(7, "Ann", "Old", "F", "free")]


def test_sunday_and_equal_seconds(spark):
    df = spark.createDataFrame([(dt.datetime(2019, 3, 3, 12),)], "t timestamp")  # a Sunday
    r = df.select(weekday_of("t", "monday0").alias("a"), weekday_of("t", "sunday0").alias("b"),
                  weekday_of("t", "name").alias("c"), weekday_of("t", "iso").alias("d")).collect()[0]
    assert tuple(r) == (6, 0, "Sunday", 7)
    log = spark.createDataFrame([_play(1551614400100, "free", "X", 0), _play(1551614400900, "free", "X", 1)],
                                ACTIVITY_LOG)
    assert listening.build_time_lake_from(log).count() == 1
    assert listening.build_time_relational_from(log).count() == 2


def test_json_staging_with_text_numbers_and_a_malformed_line(spark, tmp_path):
    lines = [json.dumps({"userId": ""}), json.dumps({"userId": "7"}), json.dumps({"userId": 8}),
             json.dumps({"userId": None}), "{not json"]  # made-up events, one deliberately broken
    (tmp_path / "events.json").write_text("\n".join(lines) + "\n")
    staged = stage_json(spark, str(tmp_path), T.StructType([T.StructField("userId", T.StringType())]))
    values = sorted((r.userId is None, r.userId or "") for r in staged.collect())
    assert values == [(False, ""), (False, "7"), (False, "8"), (True, ""), (True, "")]


def test_sizes_compare_as_numbers_and_dashes_count_as_zero(spark):
    # Made-up log lines.
    lines = ['h1 - - [07/Mar/2019:10:00:00 +0000] "GET /a HTTP/1.0" 200 9',
             'h2 - - [07/Mar/2019:10:00:01 +0000] "GET /b HTTP/1.0" 200 100',
             'h3 - - [07/Mar/2019:10:00:02 +0000] "GET /c" 304 -']
    parsed = parse_access_log(spark.createDataFrame([(v,) for v in lines], "value string"))
    top = top_k(parsed.select("host", "content_size_bytes"), 3,
                [F.col("content_size_bytes").desc(), F.col("host").asc()]).collect()
    assert [(r.host, r.content_size_bytes) for r in top] == [("h2", 100), ("h1", 9), ("h3", 0)]


def test_a_line_break_behind_the_size_makes_a_log_line_invalid(spark):
    line = 'h1 - - [07/Mar/2019:10:00:00 +0000] "GET /a HTTP/1.0" 200 9'
    # Made-up lines; the last two deliberately end in characters that some patterns take for a line end.
    lines = spark.createDataFrame([(line,), (line + "\u2028",), (line + "\u0085",)], "value string")
    assert [r.is_valid for r in parse_access_log(lines).collect()] == [True, False, False]

