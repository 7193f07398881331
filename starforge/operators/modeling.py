"""Normal forms, denormalisation, incremental loads and constraint audits.

Stored Parquet tables cannot be updated in place, so every merge below returns
a new DataFrame; the caller writes it to a new location, never over the table
it reads.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.dedupe import dedupe_by_key


def to_first_normal_form(df: DataFrame, array_col: str, item_col: str,
                         position_col: str | None = None) -> DataFrame:
    """One row per array element, carrying the parent columns.

    NULL and empty arrays give no row; a repeated element gives a row each.
    The optional position (0-based) makes a child key with the parent's key.
    """
    parents = [c for c in df.columns if c != array_col]
    if position_col:
        return df.select(*parents, F.posexplode(array_col).alias(position_col, item_col))
    return df.select(*parents, F.explode(array_col).alias(item_col))


def decompose(df: DataFrame, dependents: Sequence[str], id_col: str) -> tuple[DataFrame, DataFrame]:
    """Split ``dependents`` off into their own table with new ids.

    Returns ``(parent, child)``: the child holds one row per distinct value
    combination (NULL equals NULL) and a new id; the parent replaces those
    columns by the id.  The caller must persist the child before building
    further on it, since its ids are assigned once per evaluation.
    """
    child = df.select(*dependents).distinct().withColumn(id_col, F.monotonically_increasing_id())
    return child_parent(df, child, dependents, id_col), child


def child_parent(df: DataFrame, child: DataFrame, dependents: Sequence[str], id_col: str) -> DataFrame:
    """Replace ``dependents`` of ``df`` by the id of the matching ``child`` row."""
    c = child.select(id_col, *[F.col(d).alias(f"_c_{d}") for d in dependents])
    cond = [F.col(d).eqNullSafe(F.col(f"_c_{d}")) for d in dependents]
    keep = [x for x in df.columns if x not in dependents]
    return df.join(c, cond, "inner").select(*keep, id_col)


def insert_ignore(target: DataFrame, batch: DataFrame, key: Sequence[str],
                  order: Sequence[str | Column]) -> DataFrame:
    """``ON CONFLICT DO NOTHING``: existing rows win; a batch adds each new key's first row."""
    first = dedupe_by_key(batch, key, order)
    new = first.join(target.select(*key), list(key), "left_anti")
    return target.unionByName(new.select(*target.columns))


def upsert_columns(target: DataFrame, batch: DataFrame, key: Sequence[str], update: Sequence[str],
                   order: Sequence[str | Column]) -> DataFrame:
    """``ON CONFLICT DO UPDATE`` of some columns.

    Keys already in ``target`` keep their other columns and take ``update``
    from the batch's last row by ``order`` (if the batch has the key).  New keys
    take other columns from their first batch row and ``update`` from their last.
    Written as one aggregation over target and batch together, so it combines
    on the map side.
    """
    key = list(key)
    rest = [c for c in target.columns if c not in key and c not in update]
    ordered = [F.col(c) if isinstance(c, str) else c for c in order]
    tagged_batch = batch.select(*key, *rest, *update, F.lit(1).alias("_src"),
                                F.struct(*ordered).alias("_o"))
    # The target has no order of its own; give it a NULL order struct of the batch's type.
    tagged_target = target.select(*key, *rest, *update, F.lit(0).alias("_src"),
                                  F.lit(None).cast(tagged_batch.schema["_o"].dataType).alias("_o"))
    both = tagged_target.unionByName(tagged_batch)
    # Keep-first columns: the target row if any (source 0 sorts first), else the first batch row.
    first_key = F.struct(F.col("_src"), F.col("_o"))
    # Update columns: the last batch row if any (source 1 sorts last), else the target row.
    agg = both.groupBy(*key).agg(
        F.min_by(F.struct(*rest), first_key).alias("_keep"),
        F.max_by(F.struct(*update), first_key).alias("_upd"))
    return agg.select(*key, *[F.col(f"_keep.{c}").alias(c) for c in rest],
                      *[F.col(f"_upd.{c}").alias(c) for c in update]).select(*target.columns)


def insert_new_distinct(target: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Append the distinct batch rows whose key is not yet in ``target``.

    Unlike ``insert_ignore`` one batch can add several rows for a new key when
    they differ in other columns.
    """
    new = batch.select(*target.columns).distinct().join(target.select(*key).distinct(), list(key), "left_anti")
    return target.unionByName(new)


def audit_rules(rules: Mapping[str, DataFrame]) -> DataFrame:
    """``(rule, violations)`` rows from a mapping of rule name to failing rows."""
    parts = [df.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(name).alias("rule"), "violations")
             for name, df in rules.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_key_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows whose (non-NULL) key occurs more than once: primary-key violations."""
    dup = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).drop("_n")
    return df.join(dup, list(key), "left_semi")


def missing_rows(df: DataFrame, col: str) -> DataFrame:
    """Rows where a required column is NULL."""
    return df.where(F.col(col).isNull())


def orphan_rows(df: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Rows whose non-NULL foreign key has no parent row."""
    keys = parent.select(F.col(pk).alias("_pk")).distinct()
    return df.where(F.col(fk).isNotNull()).join(keys, F.col(fk) == F.col("_pk"), "left_anti")


def too_long_rows(df: DataFrame, col: str, max_chars: int) -> DataFrame:
    """Rows whose text column is longer than ``max_chars`` characters."""
    return df.where(F.char_length(col) > max_chars)


def denormalize(base: DataFrame, joins: Sequence[tuple[DataFrame, str | Sequence[str], str]],
                columns: Sequence[str | Column]) -> DataFrame:
    """A join-free table: follow ``joins`` (``(table, on, how)``) from ``base`` and keep ``columns``.

    Each join should be to a table unique on its key, so the base grain is kept
    and measures of ``base`` are not repeated.
    """
    out = base
    for table, on, how in joins:
        out = out.join(table, on, how)
    return out.select(*columns)


def audit_constraints(df: DataFrame, primary_key: Sequence[str] = (), not_null: Sequence[str] = (),
                      foreign_keys: Mapping[str, tuple[DataFrame, str]] | None = None,
                      max_length: Mapping[str, int] | None = None) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Check one table against its declared constraints.

    Returns ``(counts, failing)``: ``counts`` has one ``(rule, violations)`` row
    per rule and ``failing`` maps each rule to its failing rows.
    """
    failing: dict[str, DataFrame] = {}
    if primary_key:
        failing["pk"] = duplicate_key_rows(df, primary_key)
    for col in not_null:
        failing[f"not_null_{col}"] = missing_rows(df, col)
    for col, (parent, pk) in (foreign_keys or {}).items():
        failing[f"fk_{col}"] = orphan_rows(df, col, parent, pk)
    for col, n in (max_length or {}).items():
        failing[f"length_{col}"] = too_long_rows(df, col, n)
    return audit_rules(failing), failing
