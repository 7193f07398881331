"""Stored builds of the rental star, its column listing, and a normalisation round trip."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starforge.functions.time import date_key
from starforge.operators.aggregates import table_counts
from starforge.operators.modeling import child_parent
from starforge.operators.sets import append_by_name
from starforge.plans.rental import LOAD_DATE, RentalStar, RentalTables, build_dim_date, build_fact_sales, build_payment_wide
from starforge.session import scratch_dir
from starforge.sources.files import TABLE_NAMESPACE, insert_select, reset_tables, table_columns, write_parquet

STAR_ORDER = ["dim_date", "dim_customer", "dim_movie", "dim_store", "fact_sales"]


def write_rental_star(spark: SparkSession, data_dir: str, out_dir: str,
                      as_of: dt.date = LOAD_DATE) -> RentalStar:
    """Write the four dimensions, then the fact (a rerun replaces them); return the stored star."""
    built = RentalStar.build(spark, data_dir, as_of).tables()
    stored = {}
    for name in STAR_ORDER:
        write_parquet(built[name], f"{out_dir}/{name}")
        stored[name] = spark.read.parquet(f"{out_dir}/{name}")
    return RentalStar(**stored)


def rental_star_load(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     as_of: dt.date = LOAD_DATE) -> DataFrame:
    """Build and store the rental star from the 3NF tables; report each table's size."""
    out = out_dir or scratch_dir(spark, "rental_star_load")
    return table_counts(write_rental_star(spark, data_dir, out, as_of).tables())


def unresolved_fact_keys(star: RentalStar) -> DataFrame:
    """Fact rows whose date, customer, movie or store key has no dimension row."""
    f = star.fact_sales
    for dim, key in [(star.dim_date, "date_key"), (star.dim_customer, "customer_key"),
                     (star.dim_movie, "movie_key"), (star.dim_store, "store_key")]:
        f = f.join(dim.select(key), key, "left_anti")
    return f


RENTAL_STAR_LOAD_SQL = """
SELECT 'dim_date' AS table_name, count(DISTINCT CAST(payment_date AS DATE)) AS row_count FROM payment
UNION ALL SELECT 'dim_customer', count(*) FROM renter
UNION ALL SELECT 'dim_movie', count(*) FROM film
UNION ALL SELECT 'dim_store', count(*) FROM store
UNION ALL SELECT 'fact_sales', count(*) FROM payment p JOIN rental r ON r.rental_id = p.rental_id
          JOIN inventory i ON i.inventory_id = r.inventory_id
"""


def create_star(spark: SparkSession, built: dict[str, DataFrame], prefix: str, out_dir: str) -> dict[str, str]:
    """Create the star's tables in the catalog, typed and empty; their names there by table."""
    reset_tables(spark, TABLE_NAMESPACE, {f"{prefix}_{name}": df.schema for name, df in built.items()}, out_dir)
    return {name: f"{TABLE_NAMESPACE}.{prefix}_{name}" for name in built}


def insert_missing(rows: DataFrame, stored: DataFrame, table: str, key: str, **totals: Column) -> dict:
    """Append the rows whose key ``stored`` lacks to a catalog table; the ``totals`` over them, taken while they are written."""
    seen = Observation()
    insert_select(rows.join(stored.select(key), key, "left_anti")
                  .observe(seen, *[total.alias(name) for name, total in totals.items()]), table)
    return seen.get


def load_rental_month(tables: RentalTables, month: dt.date, stored: dict[str, str]) -> tuple[int, int, Decimal]:
    """Insert the dates and sales of a month's payments that the stored star lacks.

    Returns the number of new dates, of new sales, and the sum of these.  ``stored`` has the catalog
    names of the star's tables.  Loading a month again inserts nothing.  New rows are compared with the
    stored rows of their month only; the files of other months are skipped by their range of date keys.
    """
    begin = F.lit(month)
    paid = tables.payment.where((F.col("payment_date") >= begin) & (F.col("payment_date") < F.add_months(begin, 1)))
    of_month = F.col("date_key").between(date_key(begin), date_key(F.last_day(begin)))
    known = {name: tables.spark.table(stored[name]).where(of_month) for name in ("dim_date", "fact_sales")}
    dates = insert_missing(build_dim_date(paid), known["dim_date"], stored["dim_date"], "date_key", n=F.count(F.lit(1)))
    sales = insert_missing(build_fact_sales(paid, tables.rental, tables.inventory), known["fact_sales"], stored["fact_sales"],
                           "sales_key", n=F.count(F.lit(1)), amount=F.sum("sales_amount"))
    return dates["n"], sales["n"], sales["amount"] or Decimal(0)


def rental_star_monthly_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Create the star's tables empty, fill customers, films and stores, then load payments month by month.

    Returns what each month's load inserted.  The tables are in the catalog as ``rental_<name>``; a new
    run starts from new, empty ones.
    """
    built = RentalStar.build(spark, data_dir).tables()
    stored = create_star(spark, built, "rental", out_dir or scratch_dir(spark, "rental_star_monthly_load"))
    for name in ("dim_customer", "dim_movie", "dim_store"):
        insert_select(built[name], stored[name])
    tables = RentalTables(spark, data_dir)
    months = tables.payment.select(F.trunc("payment_date", "month").alias("month")).distinct().orderBy("month").collect()
    loads = [(month, *load_rental_month(tables, month, stored)) for month, in months]
    return spark.createDataFrame(loads, "load_month date, new_dates bigint, new_sales bigint, sales_amount decimal(28,2)")


RENTAL_STAR_MONTHLY_LOAD_SQL = """
SELECT CAST(date_trunc('month', payment_date) AS DATE) AS load_month, count(DISTINCT CAST(payment_date AS DATE)) AS new_dates,
       count(i.inventory_id) AS new_sales, coalesce(sum(amount) FILTER (WHERE i.inventory_id IS NOT NULL), 0) AS sales_amount
FROM payment p LEFT JOIN rental r ON r.rental_id = p.rental_id LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
GROUP BY 1
"""


def star_schema_columns(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Columns and lower-case types of the rental star's tables, in table column order.

    The tables are created empty, as ``rental_columns_<name>``, and listed; no row is read or written.
    """
    built = RentalStar.build(spark, data_dir).tables()
    stored = create_star(spark, built, "rental_columns", out_dir or scratch_dir(spark, "star_schema_columns"))
    listed = [table_columns(spark.table(stored[name])).select(F.lit(name).alias("table_name"), "*") for name in STAR_ORDER]
    return append_by_name(listed)


# Column names and types of the star tables, in order.
STAR_COLUMNS = {
    "dim_date": [("date_key", "int"), ("date", "date"), ("year", "smallint"), ("quarter", "smallint"),
                 ("month", "smallint"), ("day", "smallint"), ("week", "smallint"), ("is_weekend", "boolean")],
    "dim_customer": [("customer_key", "bigint"), ("customer_id", "bigint"), ("first_name", "string"),
                     ("last_name", "string"), ("email", "string"), ("address", "string"), ("address2", "string"),
                     ("district", "string"), ("city", "string"), ("country", "string"), ("postal_code", "string"),
                     ("phone", "string"), ("active", "smallint"), ("create_date", "timestamp"),
                     ("start_date", "date"), ("end_date", "date")],
    "dim_movie": [("movie_key", "bigint"), ("film_id", "bigint"), ("title", "string"), ("description", "string"),
                  ("release_year", "int"), ("language", "string"), ("original_language", "string"),
                  ("rental_duration", "smallint"), ("length", "smallint"), ("rating", "string"),
                  ("special_features", "array<string>")],
    "dim_store": [("store_key", "bigint"), ("store_id", "bigint"), ("address", "string"), ("address2", "string"),
                  ("district", "string"), ("city", "string"), ("country", "string"), ("postal_code", "string"),
                  ("manager_first_name", "string"), ("manager_last_name", "string"), ("start_date", "date"),
                  ("end_date", "date")],
    "fact_sales": [("sales_key", "bigint"), ("date_key", "int"), ("customer_key", "bigint"), ("movie_key", "bigint"),
                   ("store_key", "bigint"), ("sales_amount", "decimal(18,2)")],
}

STAR_SCHEMA_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {i + 1} AS position, '{c}' AS column_name, '{ty}' AS data_type"
    for t in STAR_ORDER for i, (c, ty) in enumerate(STAR_COLUMNS[t]))


# --------------------------------------------------------------------------
# Normalising the wide payment table again
# --------------------------------------------------------------------------

WIDE_COLUMNS = ["payment_id", "payment_date", "amount", "first_name", "last_name", "film_id", "title",
                "rating", "store_id", "store_city", "store_country"]


def decompose_wide(wide: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Split the wide payment table into stored normalised tables.

    ``renters`` get new ids (one per distinct name pair); ``films`` are keyed
    by film id and ``stores`` by store id (their attributes depend only on
    them); ``payments`` keep the renter id and the two natural keys.  The
    renter table is stored before the payments are keyed to it, so the ids
    are read from one fixed copy.
    """
    spark = wide.sparkSession
    renters = (wide.select("first_name", "last_name").distinct()
               .withColumn("renter_id", F.monotonically_increasing_id()))
    write_parquet(renters, f"{out_dir}/renters")
    renters = spark.read.parquet(f"{out_dir}/renters")
    films = wide.where(F.col("film_id").isNotNull()).select("film_id", "title", "rating").distinct()
    stores = wide.where(F.col("store_id").isNotNull()).select("store_id", "store_city", "store_country").distinct()
    payments = child_parent(wide.select("payment_id", "payment_date", "amount", "first_name", "last_name",
                                        "film_id", "store_id"),
                            renters, ["first_name", "last_name"], "renter_id")
    out = {"renters": renters}
    for name, df in [("films", films), ("stores", stores), ("payments", payments)]:
        write_parquet(df, f"{out_dir}/{name}")
        out[name] = spark.read.parquet(f"{out_dir}/{name}")
    return out


def rejoin(tables: dict[str, DataFrame]) -> DataFrame:
    """The wide rows rebuilt from the normalised tables."""
    return (tables["payments"].join(tables["renters"], "renter_id", "left")
            .join(tables["films"], "film_id", "left")
            .join(tables["stores"], "store_id", "left")
            .select(*WIDE_COLUMNS))


def decompose_payment_wide(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Normalise the wide payment table with new ids and prove the rejoin restores it.

    Returns the size of each stored table and, as ``rejoin_mismatches``, the
    number of rows in either the input or the rejoined table but not the
    other (0 when the round trip is exact).
    """
    out = out_dir or scratch_dir(spark, "decompose_payment_wide")
    wide = build_payment_wide(RentalTables(spark, data_dir))
    write_parquet(wide, f"{out}/payment_wide")
    wide = spark.read.parquet(f"{out}/payment_wide")
    tables = decompose_wide(wide, out)
    back = rejoin(tables)
    mismatches = wide.exceptAll(back).unionByName(back.exceptAll(wide))
    counts = table_counts(tables)
    check = mismatches.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("rejoin_mismatches").alias("table_name"), "row_count")
    return counts.unionByName(check)


DECOMPOSE_PAYMENT_WIDE_SQL = """
WITH w AS (SELECT p.payment_id, cu.first_name, cu.last_name, i.film_id, i.store_id
           FROM payment p LEFT JOIN renter cu ON cu.customer_id = p.customer_id
           LEFT JOIN rental r ON r.rental_id = p.rental_id LEFT JOIN inventory i ON i.inventory_id = r.inventory_id)
SELECT 'renters' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT first_name, last_name FROM w)) AS row_count
UNION ALL SELECT 'films', count(DISTINCT film_id) FROM w
UNION ALL SELECT 'stores', count(DISTINCT store_id) FROM w
UNION ALL SELECT 'payments', count(*) FROM w
UNION ALL SELECT 'rejoin_mismatches', 0
"""
