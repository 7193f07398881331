"""Declared schemas of the raw inputs and of the star tables.

Pipelines read raw files against these schemas instead of inferring them, which
saves a pass over the data and keeps types stable across files.
"""

from pyspark.sql import types as T

# Listening events, fields named and typed as the app emits them.
ACTIVITY_LOG = T.StructType([
    T.StructField("artist", T.StringType()),
    T.StructField("auth", T.StringType()),
    T.StructField("firstName", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("itemInSession", T.IntegerType()),
    T.StructField("lastName", T.StringType()),
    T.StructField("length", T.DoubleType()),
    T.StructField("level", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("page", T.StringType()),
    T.StructField("registration", T.DoubleType()),
    T.StructField("sessionId", T.LongType()),
    T.StructField("song", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("ts", T.LongType()),
    T.StructField("userAgent", T.StringType()),
    T.StructField("userId", T.StringType()),
])

# One record per song file of the catalog.
SONG_CATALOG = T.StructType([
    T.StructField("song_id", T.StringType()),
    T.StructField("num_songs", T.IntegerType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("artist_latitude", T.DoubleType()),
    T.StructField("artist_longitude", T.DoubleType()),
    T.StructField("artist_location", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("year", T.IntegerType()),
])

# Raw web-server log: one line of text per row.
ACCESS_LOG = T.StructType([T.StructField("value", T.StringType())])

DURATION = T.DecimalType(15, 5)
MONEY = T.DecimalType(18, 2)
