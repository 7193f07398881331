"""Equi-joins over normalised and star schemas.

Spark chooses how to join: its broadcast threshold and adaptive execution pick
broadcast or shuffle joins from measured sizes, and split skewed partitions of
shuffle joins at run time.  Only a table that its caller declares to be of fixed
size is hinted for broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def inner_join(left: DataFrame, right: DataFrame, on: str | Sequence[str] | Column) -> DataFrame:
    """Two-table equi-join; duplicate keys fan out."""
    return left.join(right, on, "inner")


def chain_join(base: DataFrame, steps: Sequence[tuple[DataFrame, str | Sequence[str] | Column, str]]) -> DataFrame:
    """Follow foreign keys across tables: each step is ``(table, on, how)``."""
    out = base
    for table, on, how in steps:
        out = out.join(table, on, how)
    return out


def star_join(fact: DataFrame, dims: Sequence[tuple[DataFrame, str | Sequence[str] | Column, bool]],
              where: Column | None = None, how: str = "inner") -> DataFrame:
    """Join a fact to dimensions; each is ``(dim, on, fixed_size)``.

    Filters on the fact are applied first so they reach the scan.  A dimension
    of ``fixed_size``, such as the days of a week, never grows with the data
    and is broadcast.
    """
    out = fact.where(where) if where is not None else fact
    for dim, on, fixed_size in dims:
        out = out.join(F.broadcast(dim) if fixed_size else dim, on, how)
    return out


def role_playing_join(df: DataFrame, dim: DataFrame, dim_key: str, value: str,
                      roles: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Join one dimension several times under different roles.

    Each role is ``(fk_column, output_name, how)``, e.g. the spoken language
    (inner) and the original language (left, NULL when absent).
    """
    out = df
    for fk, name, how in roles:
        role = dim.select(F.col(dim_key).alias(f"_{name}_key"), F.col(value).alias(name))
        out = out.join(role, out[fk] == role[f"_{name}_key"], how).drop(f"_{name}_key")
    return out


def not_in(df: DataFrame, col: str, other: DataFrame, other_col: str) -> DataFrame:
    """Rows whose ``col`` is NOT IN ``other.other_col``, with SQL's NULL rule.

    A NULL among the values empties the result (unless there are no values),
    and a NULL on the left is never kept when values exist.  The NULL check is
    a pair of scalar subqueries evaluated once; the membership test is an anti
    join on the non-NULL values.
    """
    values = other.select(F.col(other_col).alias("_v"))
    n = values.agg(F.count(F.lit(1))).scalar()
    nulls = values.agg(F.count_if(F.col("_v").isNull())).scalar()
    present = values.where(F.col("_v").isNotNull()).distinct()
    kept = df.join(present, df[col] == present["_v"], "left_anti")
    return kept.where((n == 0) | ((nulls == 0) & F.col(col).isNotNull()))


def anti_join_keys(df: DataFrame, loaded: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key tuple does not occur in ``loaded``; NULL keys never match."""
    return df.join(loaded.select(*keys).distinct(), list(keys), "left_anti").select(*df.columns)


def lookup_first_match(events: DataFrame, catalog: DataFrame, on: Sequence[tuple[Column, str]],
                       pick: str, take: Sequence[str]) -> DataFrame:
    """Left-join each event to at most one catalog row.

    ``on`` pairs an event expression with a catalog column name.  Catalog rows
    are first reduced to one per key (the smallest ``pick``), so the join can
    never fan out; events without a match get NULLs.
    """
    keys = [name for _, name in on]
    return join_first_match(events, first_match_per_key(catalog, keys, pick, take), [expr for expr, _ in on], take)


def first_match_per_key(catalog: DataFrame, keys: Sequence[str], pick: str, take: Sequence[str]) -> DataFrame:
    """The catalog reduced to one row per key (the smallest ``pick``): key columns
    ``_k0, _k1, ...`` and the taken columns in a struct ``_m``.  It can be stored
    once and joined by ``join_first_match`` many times.

    Rows still grouped by key would go into the join as they are, and Spark then
    can't split the events of a very common key.  The rebalance hint deals the
    few rows anew, so the join shuffles both sides itself and can."""
    return (catalog.groupBy(*keys)
            .agg(F.min_by(F.struct(F.col(pick), *[F.col(t) for t in take if t != pick]),
                          F.col(pick)).alias("_m"))
            .select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], "_m")
            .hint("rebalance"))


def join_first_match(events: DataFrame, one_per_key: DataFrame, exprs: Sequence[Column],
                     take: Sequence[str]) -> DataFrame:
    """Left-join events to a ``first_match_per_key`` table on event expressions."""
    cond = [expr == one_per_key[f"_k{i}"] for i, expr in enumerate(exprs)]
    joined = events.join(one_per_key, cond, "left")
    return joined.select(*events.columns, *[F.col(f"_m.{t}").alias(t) for t in take])
