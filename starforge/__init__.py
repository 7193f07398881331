"""starforge: dimensional modelling and event-log analytics on Spark.

Raw JSON, CSV and text become typed tables; the package normalises them or
builds star schemas, applies incremental loads and upserts, stores the results
as partitioned, bucketed or query-keyed Parquet, and answers OLAP and
clickstream, web-log and text questions over them.  Every job is a composition
of DataFrame operations planned by Catalyst.
"""

__version__ = "0.1.0"
