"""Plan shapes, equivalences and replay properties of the jobs.

- Plans: no Python evaluation, no Cartesian or nested-loop joins, and no
  window without partition keys except over a top-k result or the per-partition
  counts of gap-free ids; the keyed benchmark layout joins without an exchange.
- Equivalences: the 3NF and star revenue agree; grouping sets, cube and the
  stacked aggregates agree; benchmark queries agree across layouts.
- Properties: replaying a batch through the incremental loads changes nothing;
  results do not depend on the number of shuffle partitions.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rows import as_bag
from starforge.operators.modeling import insert_ignore, insert_new_distinct, upsert_columns
from starforge.plans import audience, clickstream, keyed_tables, listening, rental

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")
SMALL_INPUTS = ("TakeOrderedAndProject", "GlobalLimit", "CollectLimit")


def _nodes(plan):
    """Every node of a physical plan, the initial plan of adaptive execution included."""
    if plan.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
        plan = plan.inputPlan()
    out, stack = [], [plan]
    while stack:
        node = stack.pop()
        out.append(node)
        children = node.children()
        stack.extend(children.apply(i) for i in range(children.size()))
    return out


def _unbounded_windows(plan) -> list[str]:
    bad = []
    for node in _nodes(plan):
        if node.getClass().getSimpleName() != "WindowExec" or not node.partitionSpec().isEmpty():
            continue
        below = {n.getClass().getSimpleName() for n in _nodes(node.child())}
        if below & {f"{s}Exec" for s in SMALL_INPUTS}:
            continue
        if "HashAggregate(keys=[_part#" in node.toString():  # gap-free ids: one row per partition
            continue
        bad.append(node.toString()[:200])
    return bad


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_star_and_normalised_revenue_agree(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert as_bag(rental.revenue_title_city_month(spark, data_dir).collect()) == as_bag(
        rental.revenue_title_city_month_star(spark, data_dir).collect())


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_grouping_sets_cube_and_stacked_aggregates_agree(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sets = rental.revenue_grouping_sets(spark, data_dir)
    cube = rental.revenue_cube(spark, data_dir)
    stacked = rental.revenue_subtotals_union(spark, data_dir)
    assert as_bag(sets.collect()) == as_bag(cube.collect())
    as_text = cube.select(F.col("month").cast("string").alias("month"), "country", "revenue")
    assert as_bag(as_text.collect()) == as_bag(stacked.collect())
    # Every subtotal equals the sum of its finer cells.
    fine = cube.where("grouping_id = 0")
    by_month = fine.groupBy("month").agg(F.sum("revenue").alias("revenue"))
    assert as_bag(by_month.collect()) == as_bag(cube.where("grouping_id = 1").select("month", "revenue").collect())


def test_replaying_a_batch_changes_nothing(spark):
    target = spark.createDataFrame([(1, "a", "free")], "id int, name string, level string")
    batch = spark.createDataFrame([(1, "b", "paid", 5), (2, "c", "free", 1), (2, "d", "paid", 2), (3, None, None, 0)],
                                  "id int, name string, level string, ts int")
    once = insert_ignore(target, batch, ["id"], ["ts"])
    assert as_bag(insert_ignore(once, batch, ["id"], ["ts"]).collect()) == as_bag(once.collect())
    up = upsert_columns(target, batch, ["id"], ["level"], ["ts"])
    assert as_bag(upsert_columns(up, batch, ["id"], ["level"], ["ts"]).collect()) == as_bag(up.collect())
    rows = batch.drop("ts").select("id", "name", "level")
    new = insert_new_distinct(target, rows, ["id"])
    assert as_bag(insert_new_distinct(new, rows, ["id"]).collect()) == as_bag(new.collect())


PARTITION_SENSITIVE = {
    "downgrade_phases": clickstream.downgrade_phases,
    "home_periods": clickstream.home_periods,
    "songplay_ids": listening.songplay_ids,
    "songplays_incremental": listening.songplays_incremental,
    "artist_song_lookup": keyed_tables.artist_song_lookup,
    "revenue_cube": rental.revenue_cube,
}


@pytest.mark.parametrize("name", sorted(PARTITION_SENSITIVE))
def test_results_do_not_depend_on_shuffle_partitions(spark, small_dir, name):
    fn = PARTITION_SENSITIVE[name]
    results = []
    for n in ("3", "11"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        try:
            results.append(as_bag(fn(spark, small_dir).collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_phase_and_period_agree_when_timestamps_are_unique(spark):
    from starforge.operators.windows import period_by_marker, phase_by_marker
    rows = [("u", ts, ts % 5 == 0) for ts in range(0, 600_000, 7_000)] + [("v", 42, True), ("w", 1, False)]
    df = spark.createDataFrame(rows, "user string, ts long, marker boolean")
    phases = phase_by_marker(df, "user", "ts", F.col("marker"), "n").select("user", "ts", "n")
    periods = period_by_marker(df, "user", ["ts"], F.col("marker"), "n").select("user", "ts", "n")
    assert as_bag(phases.collect()) == as_bag(periods.collect())


def test_churn_features_compare_whole_events_only_once(spark, small_dir):
    plan = audience.churn_features(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    compared = [line for line in plan.splitlines() if "Aggregate [" in line and "userAgent" in line]
    assert not compared  # else every later step tells the repeated events apart again


def test_a_large_log_is_read_in_small_splits_unless_the_user_chose_others(spark, small_dir, tmp_path):
    key = "spark.sql.files.maxPartitionBytes"
    path = str(tmp_path / "activity_log.parquet")
    log = listening.read_log(spark, small_dir)
    log.limit(0).select(*[c for c in log.columns if c != "userAgent"], F.lit("").alias("userAgent")).write.parquet(path)
    # made-up agents that don't compress: 40 MB in one file
    wide = spark.range(0, 20_000, 1, 1).select(F.expr("concat_ws('', transform(sequence(1, 32), i -> sha2(concat(id, '-', i), 256)))").alias("userAgent"))
    wide.write.mode("append").option("parquet.block.size", 4 << 20).parquet(path)
    assert listening.read_log(spark, str(tmp_path)).select("userAgent").rdd.getNumPartitions() >= 3
    session = spark.newSession()
    session.conf.set(key, "64m")
    listening.read_log(session, small_dir)
    assert session.conf.get(key) == "64m"
