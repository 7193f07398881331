"""Differences between versions, samples by group, queues and churn on small tables made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from starforge.operators.changes import changed_rows
from starforge.operators.topk import samples_by_group
from starforge.plans.audience import churn_features_from, song_queues_from
from starforge.schemas import ACTIVITY_LOG


@pytest.mark.parametrize("ranges", [1, 8, 1 << 16])
def test_changes_between_versions(spark, ranges):
    nan = float("nan")
    same = [(f"k{i}", 1.0, "x") for i in range(50)]
    old = [*same, ("a", nan, "x"), ("b", nan, None), ("c", 1.0, "x"), ("d", 2.0, "é"), ("gone", None, None)]
    new = [*same, ("a", nan, "x"), ("b", None, ""), ("c", 1.0, "X"), ("d", 2.0, "é"), ("more", 1.0, "x")]
    old, new = (spark.createDataFrame(rows, "id string, n double, old string") for rows in (old, new))
    found = {r.id: (r.change, r.changed_columns) for r in changed_rows(old, new, "id", ranges).collect()}
    assert found == {"b": ("changed", ["n", "old"]), "c": ("changed", ["old"]), "gone": ("removed", []), "more": ("added", [])}
    assert changed_rows(new, new, "id", ranges).isEmpty() and changed_rows(new, new.limit(0), "id", ranges).count() == new.count()


def test_samples_are_repeatable_fair_and_independent_of_other_groups(spark):
    lines = [(g, f"{g} line {i}") for g, n in (("a", 200), ("b", 3), (None, 40)) for i in range(n)] + [("a", ""), ("b", None)]
    draw = random.Random(1)

    def sample(rows, k=10):
        found = samples_by_group(spark.createDataFrame(rows, "g string, v string"), "g", "v", k).collect()
        return {(r.g, r.position): (r.v, r.distinct_values) for r in found}

    first = sample(lines)
    assert Counter(g for g, _ in first) == {"a": 10, "b": 3, None: 10}
    assert {(g, n) for (g, _), (_, n) in first.items()} == {("a", 201), ("b", 3), (None, 40)}
    assert all(pair in lines for pair in ((g, v) for (g, _), (v, _) in first.items()))
    assert sample(draw.sample(lines * 3, len(lines) * 3)) == first
    assert sample([r for r in lines if r[0] == "a"]) == {at: v for at, v in first.items() if at[0] == "a"}


def _events(spark, rows):
    names = ("sessionId", "ts", "itemInSession", "artist", "song", "page", "userId")
    filled = [tuple(dict(zip(names, r)).get(f.name) for f in ACTIVITY_LOG.fields) for r in rows]
    return spark.createDataFrame(filled, ACTIVITY_LOG)


def test_queues_follow_the_most_frequent_followers(spark):
    draw = random.Random(2)
    songs = [("A", s) for s in "stuvw"] + [("B", s) for s in "st"]
    rows = [(i // 30, 10 * (i % 30) // 3, i, *draw.choice(songs), "NextSong", "1") for i in range(900)]
    times, queues = Counter(), {}
    for one, other in zip(sorted(rows), sorted(rows)[1:]):
        if one[0] == other[0] and one[3:5] != other[3:5]:
            times[one[3:5], other[3:5]] += 1
    for start in songs:
        last, queue = start, []
        while len(queue) < 4:
            best = min((-n, other) for (one, other), n in times.items() if one == last and other not in (start, *(q[0] for q in queue)))
            queue.append((best[1], -best[0]))
            last = best[1]
        queues |= {(*start, step): (*song, n) for step, (song, n) in enumerate(queue, 1)}
    found = song_queues_from(_events(spark, rows + rows[:50]), 4).collect()
    assert {(r.artist, r.song, r.step): (r.next_artist, r.next_song, r.times) for r in found} == queues


def test_churn_counts_stop_at_the_cancellation(spark):
    day = 86_400_000
    rows = [(1, 5, 0, None, None, "Home", "7"), (1, 5, 0, None, None, "Home", "7"), (1, day, 1, "a", "s", "NextSong", "7"),
            (2, day + 1, 0, None, None, "Cancel", "7"), (2, day + 2, 1, None, None, "Cancellation Confirmation", "7"),
            (3, day + 2, 0, None, None, "Help", "7"), (4, 9, 0, None, None, "Cancellation Confirmation", "8"), (5, 9, 0, None, None, "Help", "")]
    found = {r.user_id: r for r in churn_features_from(_events(spark, rows)).collect()}
    assert set(found) == {7, 8} and all(r.churned for r in found.values())
    assert tuple(found[7])[2:] == (2, 1, 2, 1, 0, 0, 0, 0, 0, 0, 0) and tuple(found[8])[2:] == (0,) * 11
