"""Film-rental store: star schema from third normal form, and its reports.

The 3NF tables are ``payment``, ``rental``, ``inventory``, ``film``,
``film_language``, ``renter``, ``address``, ``city`` and ``store``.  The
lookup tables (films, languages, cities, stores) have a fixed, small size
and are the only ones hinted for broadcast; the growing tables (payments,
rentals, inventory, renters, addresses) are joined as Spark sees fit.

Each query function takes ``(spark, data_dir)``; the ``*_SQL`` constants state
the same result in plain SQL over tables of the same names and serve as test
oracles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.time import date_key, is_weekend
from starforge.operators.ids import dense_ids
from starforge.operators.aggregates import cube, grouping_sets, table_counts, value_range
from starforge.operators.joins import role_playing_join
from starforge.operators.modeling import to_first_normal_form
from starforge.operators.topk import top_k, top_k_by_count
from starforge.schemas import MONEY
from starforge.session import scratch_dir
from starforge.sources.files import write_parquet
from starforge.sources.tables import read_table

# Load date stamped on the customer and store dimensions: the end of the
# rental period covered by the store's tables.
LOAD_DATE = dt.date(2020, 7, 1)

RENTAL_TABLES = ["payment", "rental", "inventory", "film", "film_language",
                 "renter", "address", "city", "store"]


class RentalTables:
    """Lazy handles on the 3NF tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in RENTAL_TABLES:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)


def _ts(col: str) -> Column:
    """Stored wall-clock UTC timestamps as session (UTC) timestamps."""
    return F.col(col).cast("timestamp")


# --------------------------------------------------------------------------
# Star schema
# --------------------------------------------------------------------------

def build_dim_date(payment: DataFrame) -> DataFrame:
    """One row per calendar date with a payment (not a gap-free calendar)."""
    dates = payment.select(F.to_date("payment_date").alias("date")).distinct()
    return dates.select(
        date_key("date").alias("date_key"),
        "date",
        F.year("date").cast("smallint").alias("year"),
        F.quarter("date").cast("smallint").alias("quarter"),
        F.month("date").cast("smallint").alias("month"),
        F.dayofmonth("date").cast("smallint").alias("day"),
        F.weekofyear("date").cast("smallint").alias("week"),
        is_weekend("date").alias("is_weekend"),
    )


def _address_geo(address: DataFrame, city: DataFrame) -> DataFrame:
    return address.join(city.select("city_id", "city", "country"), "city_id", "left")


def _store_geo(store: DataFrame, address: DataFrame, city: DataFrame) -> DataFrame:
    """The stores' own addresses with their geography, picked from all addresses before any join."""
    own = address.join(store.select("address_id"), "address_id", "left_semi")
    return _address_geo(own, city)


def build_dim_customer(renter: DataFrame, address: DataFrame, city: DataFrame,
                       as_of: dt.date = LOAD_DATE) -> DataFrame:
    """Each renter flattened with address and geography, stamped with the load date."""
    geo = _address_geo(address, city).select(
        "address_id", "address", "address2", "district", "city", "country", "postal_code", "phone")
    return renter.join(geo, "address_id", "left").select(
        F.col("customer_id").alias("customer_key"), "customer_id", "first_name", "last_name", "email",
        "address", "address2", "district", "city", "country", "postal_code", "phone",
        F.col("active").cast("smallint").alias("active"), _ts("create_date").alias("create_date"),
        F.lit(as_of).alias("start_date"), F.lit(as_of).alias("end_date"))


def build_dim_movie(film: DataFrame, film_language: DataFrame) -> DataFrame:
    """Film attributes with the spoken and the original language names."""
    languages = film_language.select("language_id", "name").dropDuplicates(["language_id"])
    named = role_playing_join(film, languages, "language_id", "name",
                              [("language_id", "language", "left"),
                               ("original_language_id", "original_language", "left")])
    return named.select(
        F.col("film_id").alias("movie_key"), "film_id", "title", "description", "release_year",
        "language", "original_language", "rental_duration", "length", "rating", "special_features")


def build_dim_store(store: DataFrame, address: DataFrame, city: DataFrame,
                    as_of: dt.date = LOAD_DATE) -> DataFrame:
    """Each store with its address, geography and manager, stamped with the load date."""
    geo = _store_geo(store, address, city).select(
        F.col("address_id").alias("_aid"), "address", "address2", "district", "city", "country", "postal_code")
    return geo.join(store, geo["_aid"] == store["address_id"], "right").select(
        F.col("store_id").alias("store_key"), "store_id", "address", "address2", "district", "city",
        "country", "postal_code", "manager_first_name", "manager_last_name",
        F.lit(as_of).alias("start_date"), F.lit(as_of).alias("end_date"))


def sales_lines(payment: DataFrame, rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Payments that name a rental, with the rented copy's film and store."""
    rented = rental.select("rental_id", "inventory_id").join(
        inventory.select("inventory_id", "film_id", "store_id"), "inventory_id", "inner")
    return payment.where(F.col("rental_id").isNotNull()).join(rented, "rental_id", "inner")


def build_fact_sales(payment: DataFrame, rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """One row per payment with a rental; the store is the one holding the copy."""
    return sales_lines(payment, rental, inventory).select(
        F.col("payment_id").alias("sales_key"),
        date_key("payment_date").alias("date_key"),
        F.col("customer_id").alias("customer_key"),
        F.col("film_id").alias("movie_key"),
        F.col("store_id").alias("store_key"),
        F.col("amount").cast(MONEY).alias("sales_amount"))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date dimension: one row per date with a payment."""
    return build_dim_date(RentalTables(spark, data_dir).payment)


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension: renters with address and geography, stamped with the load date."""
    t = RentalTables(spark, data_dir)
    return build_dim_customer(t.renter, t.address, t.city)


def dim_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie dimension: films with spoken and original language names."""
    t = RentalTables(spark, data_dir)
    return build_dim_movie(t.film, t.film_language)


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store dimension: stores with address, geography and manager, stamped with the load date."""
    t = RentalTables(spark, data_dir)
    return build_dim_store(t.store, t.address, t.city)


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales fact: one row per payment with a rental, keyed to the four dimensions."""
    t = RentalTables(spark, data_dir)
    return build_fact_sales(t.payment, t.rental, t.inventory)


DIM_DATE_SQL = """
SELECT DISTINCT CAST(strftime(CAST(payment_date AS DATE), '%Y%m%d') AS INTEGER) AS date_key,
       CAST(payment_date AS DATE) AS date,
       CAST(year(payment_date) AS SMALLINT) AS year, CAST(quarter(payment_date) AS SMALLINT) AS quarter,
       CAST(month(payment_date) AS SMALLINT) AS month, CAST(day(payment_date) AS SMALLINT) AS day,
       CAST(weekofyear(payment_date) AS SMALLINT) AS week,
       isodow(payment_date) IN (6, 7) AS is_weekend
FROM payment
"""

DIM_CUSTOMER_SQL = """
SELECT r.customer_id AS customer_key, r.customer_id, r.first_name, r.last_name, r.email,
       a.address, a.address2, a.district, c.city, c.country, a.postal_code, a.phone,
       r.active, r.create_date, DATE '2020-07-01' AS start_date, DATE '2020-07-01' AS end_date
FROM renter r LEFT JOIN address a ON a.address_id = r.address_id
LEFT JOIN city c ON c.city_id = a.city_id
"""

DIM_MOVIE_SQL = """
SELECT f.film_id AS movie_key, f.film_id, f.title, f.description, f.release_year,
       l.name AS language, o.name AS original_language, f.rental_duration, f.length, f.rating,
       f.special_features
FROM film f LEFT JOIN film_language l ON l.language_id = f.language_id
LEFT JOIN film_language o ON o.language_id = f.original_language_id
"""

DIM_STORE_SQL = """
SELECT s.store_id AS store_key, s.store_id, a.address, a.address2, a.district, c.city, c.country,
       a.postal_code, s.manager_first_name, s.manager_last_name,
       DATE '2020-07-01' AS start_date, DATE '2020-07-01' AS end_date
FROM store s LEFT JOIN address a ON a.address_id = s.address_id
LEFT JOIN city c ON c.city_id = a.city_id
"""

FACT_SALES_SQL = """
SELECT p.payment_id AS sales_key,
       CAST(strftime(CAST(p.payment_date AS DATE), '%Y%m%d') AS INTEGER) AS date_key,
       p.customer_id AS customer_key, i.film_id AS movie_key, i.store_id AS store_key,
       CAST(p.amount AS DECIMAL(18,2)) AS sales_amount
FROM payment p JOIN rental r ON r.rental_id = p.rental_id
JOIN inventory i ON i.inventory_id = r.inventory_id
"""

# --------------------------------------------------------------------------
# Reports over the normalised tables
# --------------------------------------------------------------------------


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every table of the store, in one job."""
    t = RentalTables(spark, data_dir)
    return table_counts({name: getattr(t, name) for name in RENTAL_TABLES})


TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {n}" for n in RENTAL_TABLES)


def payment_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last payment time."""
    p = RentalTables(spark, data_dir).payment.select(_ts("payment_date").alias("payment_date"))
    return value_range(p, "payment_date", "first_payment", "last_payment")


PAYMENT_PERIOD_SQL = "SELECT min(payment_date) AS first_payment, max(payment_date) AS last_payment FROM payment"


def top_districts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` districts with the most addresses (ties by name)."""
    address = RentalTables(spark, data_dir).address
    return top_k_by_count(address, "district", k, "addresses")


TOP_DISTRICTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY addresses DESC, district) AS INTEGER) AS rank, district, addresses
FROM (SELECT district, count(*) AS addresses FROM address WHERE district IS NOT NULL GROUP BY district)
QUALIFY rank <= 10
"""


def top_grossing_titles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` film titles with the most revenue; films sharing a title add up."""
    t = RentalTables(spark, data_dir)
    lines = sales_lines(t.payment, t.rental, t.inventory)
    by_film = lines.groupBy("film_id").agg(F.sum("amount").alias("_rev"))
    by_title = (by_film.join(t.film.select("film_id", "title"), "film_id")
                .groupBy("title").agg(F.sum("_rev").cast(MONEY).alias("revenue")))
    return top_k(by_title, k, [F.col("revenue").desc(), F.col("title").asc()])


TOP_GROSSING_TITLES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, title) AS INTEGER) AS rank, title, revenue
FROM (SELECT f.title, CAST(sum(p.amount) AS DECIMAL(18,2)) AS revenue
      FROM payment p JOIN rental r ON r.rental_id = p.rental_id
      JOIN inventory i ON i.inventory_id = r.inventory_id JOIN film f ON f.film_id = i.film_id
      GROUP BY f.title)
QUALIFY rank <= 10
"""


def _renter_geo(t: RentalTables) -> DataFrame:
    return t.renter.select("customer_id", "address_id").join(
        _address_geo(t.address, t.city).select("address_id", "district", "city", "country"), "address_id", "left")


def top_grossing_cities(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` customer city names whose renters paid the most."""
    t = RentalTables(spark, data_dir)
    # Pre-aggregate payments per renter before the geography joins.
    per_renter = t.payment.groupBy("customer_id").agg(F.sum("amount").alias("_rev"))
    by_city = (per_renter.join(_renter_geo(t), "customer_id")
               .groupBy("city").agg(F.sum("_rev").cast(MONEY).alias("revenue")))
    return top_k(by_city, k, [F.col("revenue").desc(), F.col("city").asc()])


TOP_GROSSING_CITIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, city) AS INTEGER) AS rank, city, revenue
FROM (SELECT c.city, CAST(sum(p.amount) AS DECIMAL(18,2)) AS revenue
      FROM payment p JOIN renter r ON r.customer_id = p.customer_id
      JOIN address a ON a.address_id = r.address_id JOIN city c ON c.city_id = a.city_id
      GROUP BY c.city)
QUALIFY rank <= 10
"""


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per month number (years merged), highest first."""
    p = RentalTables(spark, data_dir).payment
    out = (p.groupBy(F.month("payment_date").alias("month"))
           .agg(F.sum("amount").cast(MONEY).alias("revenue")))
    return out.orderBy(F.col("revenue").desc(), "month")


REVENUE_BY_MONTH_SQL = """
SELECT CAST(month(payment_date) AS INTEGER) AS month, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue
FROM payment GROUP BY 1 ORDER BY revenue DESC, month
"""


def revenue_title_city_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by film title, customer city and month straight from the 3NF tables."""
    t = RentalTables(spark, data_dir)
    lines = sales_lines(t.payment, t.rental, t.inventory)
    # Summed per (title, renter, month) before the renter join, so the join
    # sees one row per combination instead of every payment.
    per_renter = (lines.join(t.film.select("film_id", "title"), "film_id")
                  .groupBy("title", "customer_id", F.month("payment_date").alias("month"))
                  .agg(F.sum("amount").alias("_rev")))
    joined = per_renter.join(_renter_geo(t).select("customer_id", "city"), "customer_id")
    return joined.groupBy("title", "city", "month").agg(F.sum("_rev").cast(MONEY).alias("revenue"))


REVENUE_TITLE_CITY_MONTH_SQL = """
SELECT f.title, c.city, CAST(month(p.payment_date) AS INTEGER) AS month,
       CAST(sum(p.amount) AS DECIMAL(18,2)) AS revenue
FROM payment p JOIN rental r ON r.rental_id = p.rental_id
JOIN inventory i ON i.inventory_id = r.inventory_id JOIN film f ON f.film_id = i.film_id
JOIN renter cu ON cu.customer_id = p.customer_id JOIN address a ON a.address_id = cu.address_id
JOIN city c ON c.city_id = a.city_id
GROUP BY 1, 2, 3
"""


class RentalStar:
    """The star tables, built lazily from a data folder or given as stored tables."""

    def __init__(self, dim_date: DataFrame, dim_customer: DataFrame, dim_movie: DataFrame,
                 dim_store: DataFrame, fact_sales: DataFrame):
        self.dim_date = dim_date
        self.dim_customer = dim_customer
        self.dim_movie = dim_movie
        self.dim_store = dim_store
        self.fact_sales = fact_sales

    @classmethod
    def build(cls, spark: SparkSession, data_dir: str, as_of: dt.date = LOAD_DATE) -> RentalStar:
        t = RentalTables(spark, data_dir)
        return cls(build_dim_date(t.payment), build_dim_customer(t.renter, t.address, t.city, as_of),
                   build_dim_movie(t.film, t.film_language), build_dim_store(t.store, t.address, t.city, as_of),
                   build_fact_sales(t.payment, t.rental, t.inventory))

    def tables(self) -> dict[str, DataFrame]:
        return {"dim_date": self.dim_date, "dim_customer": self.dim_customer, "dim_movie": self.dim_movie,
                "dim_store": self.dim_store, "fact_sales": self.fact_sales}


def revenue_title_city_month_from_star(star: RentalStar) -> DataFrame:
    """Revenue by title, city and month from the star tables."""
    movies = star.dim_movie.select("movie_key", "title")
    customers = star.dim_customer.select("customer_key", "city")
    dates = star.dim_date.select("date_key", F.col("month").cast("int").alias("month"))
    # Summed per (movie, customer, date) first: the dimension joins then see
    # one row per combination instead of every sale.
    per_key = star.fact_sales.groupBy("movie_key", "customer_key", "date_key").agg(
        F.sum("sales_amount").alias("_rev"))
    joined = per_key.join(movies, "movie_key").join(customers, "customer_key").join(dates, "date_key")
    return joined.groupBy("title", "city", "month").agg(F.sum("_rev").cast(MONEY).alias("revenue"))


def revenue_title_city_month_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by title, customer city and month from the star tables."""
    return revenue_title_city_month_from_star(RentalStar.build(spark, data_dir))


# --------------------------------------------------------------------------
# OLAP over the star: slice, dice, roll-up, drill-down
# --------------------------------------------------------------------------

def olap_cells(star: RentalStar, level: str = "city", where: Column | None = None) -> DataFrame:
    """Revenue per (day of month, film rating, customer ``level``).

    ``level`` is ``city``, ``country`` (roll-up) or ``district`` (drill-down).
    The day comes from the date key itself, so the date dimension is not joined.
    """
    movies = star.dim_movie.select("movie_key", "rating")
    customers = star.dim_customer.select("customer_key", level)
    # Sales are summed per (day, rating, customer) before the customer join, so
    # the join sees at most 31 x 5 rows per customer instead of every payment.
    per_customer = (star.fact_sales.join(movies, "movie_key")
                    .groupBy((F.col("date_key") % 100).cast("smallint").alias("day"), "rating", "customer_key")
                    .agg(F.sum("sales_amount").alias("_rev")))
    cells = per_customer.join(customers, "customer_key")
    if where is not None:
        cells = cells.where(where)
    return cells.groupBy("day", "rating", level).agg(F.sum("_rev").cast(MONEY).alias("revenue"))


def olap_top(cells: DataFrame, level: str, k: int = 20) -> DataFrame:
    """The k largest cells by revenue, ties by day, rating and level, ranked from 1."""
    return top_k(cells, k, [F.col("revenue").desc(), F.col("day").asc(), F.col("rating").asc(),
                            F.col(level).asc()])


def olap_aggregate(star: RentalStar, level: str = "city", k: int = 20) -> DataFrame:
    """The ``k`` largest revenue cells by day of month, rating and customer ``level``."""
    return olap_top(olap_cells(star, level), level, k)


def olap_slice(star: RentalStar, dim: str, value, level: str = "city", k: int = 20) -> DataFrame:
    """The view fixed to one member of a dimension (e.g. rating 'PG-13'), that column kept."""
    return olap_top(olap_cells(star, level, F.col(dim) == F.lit(value)), level, k)


def olap_dice(star: RentalStar, members: dict[str, tuple], level: str = "city") -> DataFrame:
    """The view restricted to some members of several dimensions; every remaining cell, ranked."""
    cond = F.lit(True)
    for dim, values in members.items():
        cond = cond & F.col(dim).isin(*values)
    return _ranked(olap_cells(star, level, cond), level)


def _ranked(cells: DataFrame, level: str) -> DataFrame:
    """Every cell with its rank, numbered across range partitions, so an open dimension never lands in one task."""
    order = [F.col("revenue").desc(), F.col("day").asc(), F.col("rating").asc(), F.col(level).asc()]
    ranked = dense_ids(cells, order, "rank", start=1)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "day", "rating", level, "revenue")


def olap_roll_up(star: RentalStar, level: str = "country", k: int = 20) -> DataFrame:
    """Regroup the view at a coarser customer level (city to country)."""
    return olap_aggregate(star, level, k)


def olap_drill_down(star: RentalStar, level: str = "district", k: int = 20) -> DataFrame:
    """Regroup the view at a finer customer level (city to district)."""
    return olap_aggregate(star, level, k)


def revenue_day_rating_city(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` largest revenue cells by day of month, rating and customer city."""
    return olap_top(olap_cells(RentalStar.build(spark, data_dir), "city"), "city", k)


def revenue_slice_rating(spark: SparkSession, data_dir: str, rating: str = "PG-13", k: int = 20) -> DataFrame:
    """Slice: the day/rating/city view for one rating, the rating kept in the output."""
    cells = olap_cells(RentalStar.build(spark, data_dir), "city", F.col("rating") == F.lit(rating))
    return olap_top(cells, "city", k)


def revenue_dice(spark: SparkSession, data_dir: str, ratings=("PG-13", "PG"), city_ids=(1, 2),
                 days=(1, 15, 30)) -> DataFrame:
    """Dice: the day/rating/city view restricted to some members of each dimension.

    Cities are chosen by id and matched by name, so other cities of the same
    name count too.
    """
    t = RentalTables(spark, data_dir)
    star = RentalStar.build(spark, data_dir)
    names = t.city.where(F.col("city_id").isin(*city_ids)).select("city").distinct()
    cells = olap_cells(star, "city", F.col("rating").isin(*ratings) & F.col("day").isin(*days))
    return _ranked(cells.join(names, "city", "left_semi").select("day", "rating", "city", "revenue"), "city")


def revenue_roll_up_country(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Roll-up: the view with the customer's country in place of the city."""
    return olap_top(olap_cells(RentalStar.build(spark, data_dir), "country"), "country", k)


def revenue_drill_down_district(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Drill-down: the view with the customer's district in place of the city."""
    return olap_top(olap_cells(RentalStar.build(spark, data_dir), "district"), "district", k)


_OLAP_BASE = """
SELECT CAST(day(p.payment_date) AS SMALLINT) AS day, f.rating, c.city, c.country, a.district, p.amount
FROM payment p JOIN rental r ON r.rental_id = p.rental_id
JOIN inventory i ON i.inventory_id = r.inventory_id JOIN film f ON f.film_id = i.film_id
JOIN renter cu ON cu.customer_id = p.customer_id JOIN address a ON a.address_id = cu.address_id
JOIN city c ON c.city_id = a.city_id
"""


def _olap_sql(level: str, where: str = "TRUE", k: int = 20) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, day, rating, {level}) AS INTEGER) AS rank,
       day, rating, {level}, revenue
FROM (SELECT day, rating, {level}, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue
      FROM ({_OLAP_BASE}) WHERE {where} GROUP BY 1, 2, 3)
QUALIFY rank <= {k}
"""


REVENUE_DAY_RATING_CITY_SQL = _olap_sql("city")
REVENUE_SLICE_RATING_SQL = _olap_sql("city", "rating = 'PG-13'")
REVENUE_DICE_SQL = _olap_sql(
    "city", "rating IN ('PG-13', 'PG') AND day IN (1, 15, 30) "
            "AND city IN (SELECT city FROM city WHERE city_id IN (1, 2))", 1000)
REVENUE_ROLL_UP_COUNTRY_SQL = _olap_sql("country")
REVENUE_DRILL_DOWN_DISTRICT_SQL = _olap_sql("district")

# --------------------------------------------------------------------------
# Grouping sets, cube and the equivalent union of four aggregates
# --------------------------------------------------------------------------


def store_country_sales(t: RentalTables) -> DataFrame:
    """Sales with month number and the country of the store holding the copy."""
    stores = t.store.select("store_id", "address_id")
    store_geo = stores.join(_store_geo(t.store, t.address, t.city).select("address_id", "country"), "address_id", "left")
    lines = sales_lines(t.payment, t.rental, t.inventory)
    return (lines.join(store_geo.select("store_id", "country"), "store_id", "left")
            .select(F.month("payment_date").alias("month"), "country", "amount"))


def revenue_grouping_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grand total, per month, per store country and per both, in one pass."""
    sales = store_country_sales(RentalTables(spark, data_dir))
    return grouping_sets(sales, [[], ["month"], ["country"], ["month", "country"]], ["month", "country"],
                         F.sum("amount").cast(MONEY)).select("month", "country", "grouping_id", "revenue")


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every subset of (month, store country), subtotals marked by ``grouping_id``."""
    sales = store_country_sales(RentalTables(spark, data_dir))
    return cube(sales, ["month", "country"], F.sum("amount").cast(MONEY)).select(
        "month", "country", "grouping_id", "revenue")


def revenue_subtotals_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cube as four aggregates stacked by position, month as text; empty if there are no sales.

    Sales are summed per month and country once; the four aggregates read that small table.
    """
    cells = store_country_sales(RentalTables(spark, data_dir)).groupBy(F.col("month").cast("string").alias("month"), "country")
    path = f"{scratch_dir(spark, 'revenue_subtotals')}/cells"
    write_parquet(cells.agg(F.sum("amount").alias("revenue")), path)
    cells = spark.read.parquet(path)
    total = F.sum("revenue").cast(MONEY).alias("revenue")
    null_text = F.lit(None).cast("string")
    everything = cells.agg(total, F.count(F.lit(1)).alias("n")).where(F.col("n") > 0)
    parts = [
        everything.select(null_text.alias("month"), null_text.alias("country"), "revenue"),
        cells.groupBy("month").agg(total).select("month", null_text.alias("country"), "revenue"),
        cells.groupBy("country").agg(total).select(null_text.alias("month"), "country", "revenue"),
        cells.select("month", "country", F.col("revenue").cast(MONEY).alias("revenue")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out


_STORE_SALES_SQL = """
SELECT CAST(month(p.payment_date) AS INTEGER) AS month, c.country, p.amount
FROM payment p JOIN rental r ON r.rental_id = p.rental_id
JOIN inventory i ON i.inventory_id = r.inventory_id
LEFT JOIN store s ON s.store_id = i.store_id LEFT JOIN address a ON a.address_id = s.address_id
LEFT JOIN city c ON c.city_id = a.city_id
"""

REVENUE_GROUPING_SETS_SQL = f"""
SELECT month, country, CAST(grouping(month, country) AS INTEGER) AS grouping_id,
       CAST(sum(amount) AS DECIMAL(18,2)) AS revenue
FROM ({_STORE_SALES_SQL}) GROUP BY GROUPING SETS ((), (month), (country), (month, country))
"""

REVENUE_CUBE_SQL = f"""
SELECT month, country, CAST(grouping(month, country) AS INTEGER) AS grouping_id,
       CAST(sum(amount) AS DECIMAL(18,2)) AS revenue
FROM ({_STORE_SALES_SQL}) GROUP BY CUBE (month, country)
"""

REVENUE_SUBTOTALS_UNION_SQL = f"""
WITH s AS ({_STORE_SALES_SQL})
SELECT NULL::VARCHAR AS month, NULL::VARCHAR AS country, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue FROM s
UNION ALL SELECT CAST(month AS VARCHAR), NULL, CAST(sum(amount) AS DECIMAL(18,2)) FROM s GROUP BY month
UNION ALL SELECT NULL, country, CAST(sum(amount) AS DECIMAL(18,2)) FROM s GROUP BY country
UNION ALL SELECT CAST(month AS VARCHAR), country, CAST(sum(amount) AS DECIMAL(18,2)) FROM s GROUP BY month, country
"""

# --------------------------------------------------------------------------
# Other star and normalisation reports
# --------------------------------------------------------------------------


def revenue_by_cashier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per staff member with the name of the store they manage."""
    t = RentalTables(spark, data_dir)
    per_staff = t.payment.groupBy("staff_id").agg(F.sum("amount").cast(MONEY).alias("revenue"))
    managers = t.store.select(F.col("manager_staff_id").alias("staff_id"),
                              F.col("manager_first_name").alias("first_name"),
                              F.col("manager_last_name").alias("last_name"))
    return per_staff.join(managers, "staff_id", "left").select("staff_id", "first_name", "last_name", "revenue")


REVENUE_BY_CASHIER_SQL = """
SELECT p.staff_id, s.manager_first_name AS first_name, s.manager_last_name AS last_name, p.revenue
FROM (SELECT staff_id, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue FROM payment GROUP BY staff_id) p
LEFT JOIN store s ON s.manager_staff_id = p.staff_id
"""


def big_spenders(spark: SparkSession, data_dir: str, threshold: str = "9.00") -> DataFrame:
    """Single payments above a threshold with renter, store of the copy and film."""
    t = RentalTables(spark, data_dir)
    big = t.payment.where(F.col("amount") > F.lit(threshold).cast("decimal(5,2)"))
    lines = sales_lines(big, t.rental, t.inventory)
    return (lines.join(t.renter.select("customer_id", "first_name", "last_name", "active"), "customer_id")
            .join(t.film.select("film_id", "title"), "film_id")
            .select("payment_id", "first_name", "last_name", "active", "store_id", "title", "amount"))


BIG_SPENDERS_SQL = """
SELECT p.payment_id, cu.first_name, cu.last_name, cu.active, i.store_id, f.title, p.amount
FROM payment p JOIN rental r ON r.rental_id = p.rental_id
JOIN inventory i ON i.inventory_id = r.inventory_id JOIN film f ON f.film_id = i.film_id
JOIN renter cu ON cu.customer_id = p.customer_id
WHERE p.amount > 9.00
"""


def renter_total_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments and total per renter; renters who never paid show zero."""
    t = RentalTables(spark, data_dir)
    per_renter = t.payment.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("_total"))
    return (t.renter.select("customer_id", "first_name", "last_name")
            .join(per_renter, "customer_id", "left")
            .select("customer_id", "first_name", "last_name",
                    F.coalesce("payments", F.lit(0)).cast("long").alias("payments"),
                    F.coalesce(F.col("_total"), F.lit(0)).cast(MONEY).alias("total")))


RENTER_TOTAL_SPEND_SQL = """
SELECT r.customer_id, r.first_name, r.last_name, count(p.payment_id) AS payments,
       CAST(coalesce(sum(p.amount), 0) AS DECIMAL(18,2)) AS total
FROM renter r LEFT JOIN payment p ON p.customer_id = r.customer_id
GROUP BY r.customer_id, r.first_name, r.last_name
"""


def unpaid_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rentals that no payment names, whatever its amount, with renter, film and rate."""
    t = RentalTables(spark, data_dir)
    films = t.inventory.join(t.film.select("film_id", "title", "rental_rate"), "film_id", "left").select("inventory_id", "title", "rental_rate")
    renters = t.renter.select("customer_id", "first_name", "last_name", "email")
    unpaid = t.rental.join(t.payment.select("rental_id"), "rental_id", "left_anti")
    return (unpaid.join(renters, "customer_id", "left").join(films, "inventory_id", "left")
            .select("rental_id", "rental_date", "customer_id", "first_name", "last_name", "email", "title", "rental_rate",
                    F.col("return_date").isNotNull().alias("returned")))


UNPAID_RENTALS_SQL = """
SELECT r.rental_id, r.rental_date, r.customer_id, c.first_name, c.last_name, c.email, f.title, f.rental_rate,
       r.return_date IS NOT NULL AS returned
FROM rental r LEFT JOIN renter c ON c.customer_id = r.customer_id
LEFT JOIN inventory i ON i.inventory_id = r.inventory_id LEFT JOIN film f ON f.film_id = i.film_id
WHERE NOT EXISTS (SELECT 1 FROM payment p WHERE p.rental_id = r.rental_id)
"""


def film_features_1nf(spark: SparkSession, data_dir: str) -> DataFrame:
    """First normal form of the films' feature lists: one row per film and feature."""
    film = RentalTables(spark, data_dir).film.select("film_id", "title", "rating", "special_features")
    return to_first_normal_form(film, "special_features", "feature")


FILM_FEATURES_1NF_SQL = """
SELECT film_id, title, rating, unnest(special_features) AS feature FROM film
"""


def build_payment_wide(t: RentalTables) -> DataFrame:
    """Each payment with renter, film and store geography, never repeating a payment.

    Every join follows a unique key with a left join, so the row count and the
    sum of amounts equal those of the payments.
    """
    store_geo = (t.store.select("store_id", "address_id")
                 .join(_store_geo(t.store, t.address, t.city).select("address_id", "city", "country"), "address_id", "left")
                 .select("store_id", F.col("city").alias("store_city"), F.col("country").alias("store_country")))
    copies = (t.rental.select("rental_id", "inventory_id")
              .join(t.inventory.select("inventory_id", "film_id", "store_id"), "inventory_id", "left")
              .join(t.film.select("film_id", "title", "rating"), "film_id", "left")
              .join(store_geo, "store_id", "left"))
    return (t.payment.join(t.renter.select("customer_id", "first_name", "last_name"), "customer_id", "left")
            .join(copies, "rental_id", "left")
            .select("payment_id", _ts("payment_date").alias("payment_date"), "amount", "first_name", "last_name",
                    "film_id", "title", "rating", "store_id", "store_city", "store_country"))


def payment_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join-free payment table: each payment with renter, film and store geography."""
    return build_payment_wide(RentalTables(spark, data_dir))


PAYMENT_WIDE_SQL = """
SELECT p.payment_id, p.payment_date, p.amount, cu.first_name, cu.last_name,
       f.film_id, f.title, f.rating, i.store_id, c.city AS store_city, c.country AS store_country
FROM payment p LEFT JOIN renter cu ON cu.customer_id = p.customer_id
LEFT JOIN rental r ON r.rental_id = p.rental_id
LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
LEFT JOIN film f ON f.film_id = i.film_id
LEFT JOIN store s ON s.store_id = i.store_id LEFT JOIN address a ON a.address_id = s.address_id
LEFT JOIN city c ON c.city_id = a.city_id
"""

REVENUE_TITLE_CITY_MONTH_STAR_SQL = REVENUE_TITLE_CITY_MONTH_SQL


def copies_on_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film copies of each store that are out on loan on each day of the rental period, and its stock.

    A copy is out from the day it is rented to the day it comes back, for good if it never does, and
    counts once a day.  Its loans are first reduced to one per starting day, then cut so that they don't
    overlap, so only the days on which copies leave and return are counted, not every day of every loan.
    """
    t = RentalTables(spark, data_dir)
    never = F.lit(dt.date(9999, 12, 30))
    loans = t.rental.groupBy("inventory_id", F.to_date("rental_date").alias("out")).agg(
        F.max(F.coalesce(F.to_date("return_date"), never)).alias("back"))
    before = F.max("back").over(Window.partitionBy("inventory_id").orderBy("out").rowsBetween(Window.unboundedPreceding, -1))
    loans = loans.withColumn("out", F.greatest("out", F.date_add(before, 1))).where(F.col("out") <= F.col("back"))
    moves = loans.select("inventory_id", F.explode(F.array(
        F.struct(F.col("out").alias("day"), F.lit(1).alias("n")),
        F.struct(F.date_add("back", 1).alias("day"), F.lit(-1).alias("n")))).alias("move"))
    moves = moves.join(t.inventory.select("inventory_id", "store_id"), "inventory_id").groupBy(
        "store_id", "move.day").agg(F.sum("move.n").alias("change"))

    first, last = (t.rental.agg(f(F.to_date("rental_date"))).scalar() for f in (F.min, F.max))
    stock = t.inventory.groupBy("store_id").agg(F.count(F.lit(1)).alias("copies"))
    days = t.store.select("store_id").join(stock, "store_id", "left").select(
        "store_id", F.explode(F.sequence(first, last)).alias("day"), F.coalesce("copies", F.lit(0)).alias("stock"))
    # One row per day and store, so a store's running sum is short.
    so_far = F.sum(F.coalesce("change", F.lit(0))).over(Window.partitionBy("store_id").orderBy("day"))
    return days.join(moves, ["store_id", "day"], "left").select("store_id", "day", "stock", so_far.alias("on_loan"))


COPIES_ON_LOAN_SQL = """
WITH d AS (SELECT CAST(unnest(generate_series(CAST(min(rental_date) AS DATE), CAST(max(rental_date) AS DATE),
                                              INTERVAL 1 DAY)) AS DATE) AS day FROM rental),
o AS (SELECT store_id, day, count(DISTINCT inventory_id) AS n FROM rental JOIN inventory USING (inventory_id)
      JOIN d ON day >= CAST(rental_date AS DATE) AND (return_date IS NULL OR day <= CAST(return_date AS DATE))
      GROUP BY 1, 2)
SELECT s.store_id, d.day, (SELECT count(*) FROM inventory i WHERE i.store_id = s.store_id) AS stock,
       coalesce(n, 0) AS on_loan
FROM store s CROSS JOIN d LEFT JOIN o ON o.store_id = s.store_id AND o.day = d.day
"""
