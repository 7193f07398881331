"""Streaming jobs fed file by file, stopped and restarted, against batch results.

The log is cut into files that arrive newest first, so older rows come late,
and one file repeats rows of another.  Each job runs on the first files, is
stopped, gets the rest and runs again from its checkpoint; a third run with
no new files must change nothing.
"""

from __future__ import annotations

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from rows import as_bag
from starforge.plans import clickstream, listening
from starforge.streaming import listening as streaming


@pytest.fixture()
def arriving_log(odd_dir, tmp_path):
    """A source folder and a function adding the next files to it."""
    log = pq.read_table(f"{odd_dir}/activity_log.parquet")
    ts = log.column("ts")
    cuts = [int(x) for x in pc.quantile(ts, q=[0.25, 0.5, 0.75]).to_pylist()]
    slices = [
        log.filter(pc.greater_equal(ts, cuts[2])),
        log.filter(pc.less(ts, cuts[0])),
        log.filter(pc.and_(pc.greater_equal(ts, cuts[0]), pc.less(ts, cuts[1]))),
        log.filter(pc.and_(pc.greater_equal(ts, cuts[1]), pc.less(ts, cuts[2]))),
    ]
    slices.append(slices[1].slice(0, 500))  # copies of old rows, arriving last
    src = tmp_path / "incoming"
    src.mkdir()
    state = {"next": 0}

    def add(n: int) -> None:
        for _ in range(n):
            i = state["next"]
            pq.write_table(slices[i], str(src / f"part-{i}.parquet"))
            state["next"] += 1

    return str(src), add


def _run_three_times(job, spark, odd_dir, src, add, out):
    add(2)
    job(spark, odd_dir, out_dir=out, source_dir=src, max_files_per_trigger=1).collect()
    add(3)
    second = job(spark, odd_dir, out_dir=out, source_dir=src, max_files_per_trigger=1).collect()
    third = job(spark, odd_dir, out_dir=out, source_dir=src).collect()
    assert as_bag(second) == as_bag(third)
    return third


def test_plays_by_hour_stream_equals_batch(spark, odd_dir, arriving_log, tmp_path):
    src, add = arriving_log
    got = _run_three_times(streaming.plays_by_hour_stream, spark, odd_dir, src, add, str(tmp_path / "out"))
    want = clickstream.plays_by_hour_from(spark.read.parquet(src)).collect()
    assert as_bag(got) == as_bag(want)


def test_songplays_stream_equals_exact_fact(spark, odd_dir, arriving_log, tmp_path):
    src, add = arriving_log
    got = _run_three_times(streaming.songplays_stream_load, spark, odd_dir, src, add, str(tmp_path / "out"))
    ids = [r.songplay_id for r in got]
    assert len(ids) == len(set(ids))
    want = listening.songplays_exact(spark, odd_dir).drop("songplay_id").collect()
    assert as_bag(tuple(r)[1:] for r in got) == as_bag(want)


def test_user_level_stream_follows_newest_play(spark, duck, odd_dir, arriving_log, tmp_path):
    src, add = arriving_log
    got = _run_three_times(streaming.user_level_stream, spark, odd_dir, src, add, str(tmp_path / "out"))
    allowed = set(as_bag(duck(odd_dir).rows("""
        SELECT TRY_CAST(userId AS BIGINT), firstName, lastName, gender, level FROM activity_log
        WHERE page = 'NextSong' AND userId <> ''
        QUALIFY rank() OVER (PARTITION BY userId ORDER BY ts DESC, sessionId DESC, itemInSession DESC) = 1""")))
    rows = as_bag(got)
    assert len({r[0] for r in rows}) == len(rows)
    assert {r[0] for r in rows} == {r[0] for r in allowed}
    assert all(r in allowed for r in rows)


def test_streams_without_files_give_empty_tables(spark, odd_dir, tmp_path):
    (tmp_path / "none").mkdir()
    for job in (streaming.plays_by_hour_stream, streaming.songplays_stream_load, streaming.user_level_stream):
        assert job(spark, odd_dir, out_dir=str(tmp_path / job.__name__), source_dir=str(tmp_path / "none")).count() == 0

