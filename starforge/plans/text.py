"""Text analytics over the ``documents`` table: token counts and part-of-speech tags.

``word_count`` counts whitespace-separated tokens exactly.  ``tag_tokens`` tags every token with a model
for the text's language, which is first learned from the documents themselves (``operators.tagger``).
``proper_nouns`` counts from tags of that shape, ``proper_nouns_from_annotations`` from nested annotations
as pretrained taggers return them: an array of ``struct<result, metadata: map<word, ...>>`` per text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators import tagger
from starforge.sources.tables import read_table

PROPER_NOUN_TAGS = ("NNP", "NNPS")


def as_annotations(tagged: DataFrame, key: str = "doc_id") -> DataFrame:
    """Nest flat token tags into the annotation shape of trained taggers:
    ``pos: array<struct<result, metadata: map<string,string>>>`` per text, in
    token order.  One text's tokens are gathered in one task."""
    item = F.struct(F.col("index"), F.struct(
        F.col("tag").alias("result"),
        F.create_map(F.lit("word"), F.col("word"), F.lit("index"), F.col("index").cast("string")).alias("metadata")
    ).alias("a"))

    def by_index(left: Column, right: Column) -> Column:
        return F.when(left["index"] < right["index"], -1).when(left["index"] > right["index"], 1).otherwise(0)

    return (tagged.groupBy(key).agg(F.array_sort(F.collect_list(item), by_index).alias("_items"))
            .select(key, F.transform("_items", lambda x: x["a"]).alias("pos")))


def proper_nouns(tagged: DataFrame) -> DataFrame:
    """Counts of words tagged NNP or NNPS, from flat ``(word, tag)`` rows."""
    picked = tagged.where(F.col("tag").isin(*PROPER_NOUN_TAGS))
    return picked.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def proper_nouns_from_annotations(annotated: DataFrame, pos_col: str = "pos") -> DataFrame:
    """The same count from nested annotations of any tagger (token under ``metadata['word']``)."""
    tokens = annotated.select(F.explode(pos_col).alias("_t"))
    flat = tokens.select(F.col("_t.metadata").getItem("word").alias("word"), F.col("_t.result").alias("tag"))
    return proper_nouns(flat)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents, each row a whole text."""
    return read_table(spark, data_dir, "documents")


def word_count_from(df: DataFrame, col: str = "text") -> DataFrame:
    """Counts of maximal non-whitespace runs, case-sensitive, punctuation kept.

    Splitting keeps empty strings at the edges of a text; they are not tokens.
    Counting is a map-side combined aggregation, so frequent words combine
    before the shuffle.
    """
    words = df.select(F.explode(F.split(F.col(col), r"[ \t\n\r\f\u000B]+")).alias("word"))
    return words.where(F.col("word") != F.lit("")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every whitespace-separated token of the documents."""
    return word_count_from(read_documents(spark, data_dir))


WORD_COUNT_SQL = r"""
SELECT word, count(*) AS n FROM (
  SELECT unnest(regexp_split_to_array(text, '[ \t\n\r\f\x0B]+')) AS word FROM documents WHERE text IS NOT NULL)
WHERE word <> '' GROUP BY word
"""


def tag_texts(texts: DataFrame) -> DataFrame:
    """Every token of ``texts`` (``doc_id``, ``text``, ``lang``) with its tag, by models learned from the texts."""
    return tagger.tag(texts, tagger.fit_languages(texts))


def tag_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token of every document with its part-of-speech tag."""
    return tag_texts(read_documents(spark, data_dir))


def proper_noun_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words tagged as proper nouns across all documents, with their counts."""
    return proper_nouns(tag_tokens(spark, data_dir))
