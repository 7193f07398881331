"""Web-server access log: parsing raw lines and traffic reports.

Lines follow the common log layout::

    host ident user [dd/MMM/yyyy:HH:mm:ss +hhmm] "METHOD endpoint PROTOCOL" status size

The parser is one native regular-expression replacement per line, laying the
nine fields out separated by newlines (which cannot occur inside any field),
followed by a split; there is no per-row Python.
Lines that do not follow the layout, or whose time is not a real date, keep a
row with every field NULL and ``is_valid`` false.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.time import ACCESS_LOG_TIME, parse_timestamp
from starforge.operators.topk import samples_by_group, top_k
from starforge.sources.tables import read_table

# English month abbreviations as they appear in log timestamps.
MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"

LINE_PATTERN = (
    r"^(\S+) (\S+) (\S+) "
    r"\[(\d{2}/(?:" + MONTHS + r")/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\] "
    r'"(\S+) (\S+)(?: (\S+))?" '
    r"(\d{3}) (\d+|-)\z")  # unlike $, \z matches before no kind of line break

# White space ignored at both ends of a line: space, tab, newline, vertical
# tab, form feed and carriage return.
WHITESPACE = " \t\n\u000b\f\r"

FIELDS = ["host", "client_identd", "user_id", "date_time", "method", "endpoint", "protocol",
          "response_code", "content_size"]


def parse_access_log(lines: DataFrame, col: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Common Log Format lines to typed fields, one row per line, behind the columns to ``keep``."""
    text = F.btrim(F.col(col), F.lit(WHITESPACE))
    replaced = F.regexp_replace(text, LINE_PATTERN, "\n".join(f"${i}" for i in range(1, 10)))
    # A line follows the layout exactly when the replacement changed it: a
    # matching line has no newline, its replacement has eight.
    staged = lines.select(*keep, (replaced != text).alias("_match"), F.split(replaced, "\n").alias("_f"))
    fields = staged.select(*keep, "_match", *[F.get(F.col("_f"), i).alias(name) for i, name in enumerate(FIELDS)])
    typed = fields.withColumns({
        "content_size_bytes": F.when(F.col("content_size") == F.lit("-"), F.lit(0).cast("long"))
                               .otherwise(F.col("content_size").try_cast("long")),
        "parsed_date_time": parse_timestamp(F.col("date_time"), ACCESS_LOG_TIME),
    })
    valid = F.coalesce(F.col("_match") & F.col("parsed_date_time").isNotNull(), F.lit(False))
    out_cols = FIELDS + ["content_size_bytes", "parsed_date_time"]
    return typed.select(*keep, *[F.when(valid, F.col(c)).alias(c) for c in out_cols], valid.alias("is_valid"))


def read_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw lines."""
    return read_table(spark, data_dir, "access_log")


def access_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line parsed, duplicates kept, invalid lines marked."""
    return parse_access_log(read_access_log(spark, data_dir))


def valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed access-log lines that follow the common log layout."""
    return access_log_parse(spark, data_dir).where(F.col("is_valid"))


def top_hosts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` hosts sending the most requests (ties by host)."""
    counts = valid_requests(spark, data_dir).groupBy("host").agg(F.count(F.lit(1)).alias("requests"))
    return top_k(counts, k, [F.col("requests").desc(), F.col("host").asc()])


def top_endpoints(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most requested endpoints, query strings included."""
    counts = valid_requests(spark, data_dir).groupBy("endpoint").agg(F.count(F.lit(1)).alias("requests"))
    return top_k(counts, k, [F.col("requests").desc(), F.col("endpoint").asc()])


def largest_responses(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` largest responses by numeric size; an endpoint may repeat."""
    rows = valid_requests(spark, data_dir).select("host", "endpoint", "content_size_bytes", "parsed_date_time")
    return top_k(rows, k, [F.col("content_size_bytes").desc(), F.col("host").asc(), F.col("endpoint").asc(),
                           F.col("parsed_date_time").asc()])


def response_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and bytes per response code over the valid lines, repeated lines counted."""
    return valid_requests(spark, data_dir).groupBy("response_code").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("content_size_bytes").cast("long").alias("bytes"))


def top_not_found_endpoints(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` endpoints most often answered with 404 (ties by endpoint)."""
    missing = valid_requests(spark, data_dir).where(F.col("response_code") == F.lit("404"))
    counts = missing.groupBy("endpoint").agg(F.count(F.lit(1)).alias("requests"))
    return top_k(counts, k, [F.col("requests").desc(), F.col("endpoint").asc()])


def access_log_daily_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, distinct hosts and bytes per UTC day and status code.

    Aggregated first per (day, code, host), then per (day, code), so a busy
    host is combined on the map side before the distinct count.
    """
    rows = valid_requests(spark, data_dir).select(
        F.to_date("parsed_date_time").alias("day"), "response_code", "host", "content_size_bytes")
    per_host = rows.groupBy("day", "response_code", "host").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("content_size_bytes").alias("_b"))
    return per_host.groupBy("day", "response_code").agg(
        F.sum("_n").cast("long").alias("requests"), F.count("host").cast("long").alias("hosts"),
        F.sum("_b").cast("long").alias("bytes"))


_PARSED_SQL = r"""
WITH t AS (SELECT regexp_replace(value, '^\s+|\s+$', '', 'g') AS line FROM access_log),
m AS (SELECT line, regexp_full_match(line, '(\S+) (\S+) (\S+) \[(\d{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\] "(\S+) (\S+)(?: (\S+))?" (\d{3}) (\d+|-)') AS ok,
             regexp_extract(line, '^(\S+) (\S+) (\S+) \[([^\]]*)\] "(\S+) (\S+)(?: (\S+))?" (\d{3}) (\d+|-)$',
                            ['host', 'client_identd', 'user_id', 'date_time', 'method', 'endpoint', 'protocol',
                             'response_code', 'content_size']) AS f
      FROM t),
p AS (SELECT ok, f, timezone('UTC', try_strptime(f.date_time, '%d/%b/%Y:%H:%M:%S %z')) AS ts FROM m),
v AS (SELECT ok AND ts IS NOT NULL AS valid, f, ts FROM p)
SELECT CASE WHEN valid THEN f.host END AS host, CASE WHEN valid THEN f.client_identd END AS client_identd,
       CASE WHEN valid THEN f.user_id END AS user_id, CASE WHEN valid THEN f.date_time END AS date_time,
       CASE WHEN valid THEN f.method END AS method, CASE WHEN valid THEN f.endpoint END AS endpoint,
       CASE WHEN valid THEN f.protocol END AS protocol, CASE WHEN valid THEN f.response_code END AS response_code,
       CASE WHEN valid THEN f.content_size END AS content_size,
       CASE WHEN valid THEN (CASE WHEN f.content_size = '-' THEN 0 ELSE TRY_CAST(f.content_size AS BIGINT) END) END
         AS content_size_bytes,
       CASE WHEN valid THEN ts END AS parsed_date_time, coalesce(valid, false) AS is_valid
FROM v
"""

ACCESS_LOG_PARSE_SQL = _PARSED_SQL

TOP_HOSTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY requests DESC, host) AS INTEGER) AS rank, host, requests
FROM (SELECT host, count(*) AS requests FROM ({_PARSED_SQL}) WHERE is_valid GROUP BY host)
QUALIFY rank <= 10
"""

TOP_ENDPOINTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY requests DESC, endpoint) AS INTEGER) AS rank, endpoint, requests
FROM (SELECT endpoint, count(*) AS requests FROM ({_PARSED_SQL}) WHERE is_valid GROUP BY endpoint)
QUALIFY rank <= 10
"""

LARGEST_RESPONSES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY content_size_bytes DESC, host, endpoint, parsed_date_time) AS INTEGER)
         AS rank, host, endpoint, content_size_bytes, parsed_date_time
FROM ({_PARSED_SQL}) WHERE is_valid
QUALIFY rank <= 10
"""

ACCESS_LOG_DAILY_HOSTS_SQL = f"""
SELECT CAST(parsed_date_time AS DATE) AS day, response_code, count(*) AS requests, count(DISTINCT host) AS hosts,
       CAST(sum(content_size_bytes) AS BIGINT) AS bytes
FROM ({_PARSED_SQL}) WHERE is_valid GROUP BY 1, 2
"""

RESPONSE_CODE_COUNTS_SQL = f"""
SELECT response_code, count(*) AS requests, CAST(sum(content_size_bytes) AS BIGINT) AS bytes
FROM ({_PARSED_SQL}) WHERE is_valid GROUP BY 1
"""

TOP_NOT_FOUND_ENDPOINTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY requests DESC, endpoint) AS INTEGER) AS rank, endpoint, requests
FROM (SELECT endpoint, count(*) AS requests FROM ({_PARSED_SQL}) WHERE is_valid AND response_code = '404'
      GROUP BY endpoint)
QUALIFY rank <= 10
"""


def log_line_samples(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """A repeatable random sample of ``k`` distinct lines per response code, and of the unreadable ones."""
    lines = read_access_log(spark, data_dir)
    parsed = parse_access_log(lines, keep=["value"]).select("response_code", F.col("value").alias("line"))
    return samples_by_group(parsed, "response_code", "line", k).withColumnRenamed("distinct_values", "distinct_lines")


VISIT_PAUSE = 1800  # seconds without a request that still continue a visit


def access_log_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of each host, parted by pauses of more than half an hour.

    Requests within one half hour of the clock belong to one visit, so they are summed up first; what is
    then put in order for a host are half hours, however many requests it sends.
    """
    half_hour = F.floor(F.unix_seconds(F.col("parsed_date_time").cast("timestamp")) / VISIT_PAUSE)
    spans = valid_requests(spark, data_dir).groupBy("host", half_hour.alias("half_hour")).agg(
        F.min(F.struct("parsed_date_time", "endpoint")).alias("first"), F.max("parsed_date_time").alias("last"),
        F.count("*").alias("requests"), F.sum("content_size_bytes").alias("bytes"))
    in_order = Window.partitionBy("host").orderBy("half_hour")
    pause = F.col("first.parsed_date_time") - F.lag("last").over(in_order)
    begins = F.coalesce(pause > F.expr(f"INTERVAL {VISIT_PAUSE} SECONDS"), F.lit(True))
    visits = spans.withColumn("begins", begins).withColumn("visit_number", F.sum(F.col("begins").cast("bigint")).over(in_order))
    return visits.groupBy("host", "visit_number").agg(
        F.min("first.parsed_date_time").alias("started_at"), F.max("last").alias("ended_at"), F.sum("requests").alias("requests"),
        F.sum("bytes").alias("bytes"), F.min("first").getField("endpoint").alias("entry_endpoint"))


ACCESS_LOG_VISITS_SQL = f"""
WITH p AS ({ACCESS_LOG_PARSE_SQL}),
r AS (SELECT *, lag(parsed_date_time) OVER (PARTITION BY host ORDER BY parsed_date_time) AS before FROM p WHERE is_valid),
v AS (SELECT *, sum(CASE WHEN before IS NULL OR parsed_date_time > before + INTERVAL {VISIT_PAUSE} SECOND THEN 1 ELSE 0 END)
        OVER (PARTITION BY host ORDER BY parsed_date_time) AS visit_number FROM r)
SELECT host, visit_number, min(parsed_date_time) AS started_at, max(parsed_date_time) AS ended_at, count(*) AS requests,
  sum(content_size_bytes) AS bytes, (min((parsed_date_time, endpoint)))[2] AS entry_endpoint
FROM v GROUP BY host, visit_number
"""
