"""From raw documents to training tokens: select, deduplicate, mix and encode.

Each stage takes the documents that the one before kept, written and read back, and the folder of the
tables.  All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.llm import bpe, importance, language_id, mixing, simhash
from starforge.llm.common import read, stored


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that resemble those labelled as good."""
    return importance.resembling_good(docs, read(spark, data_dir, "labels"))


def language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose language can be told."""
    return language_id.in_known_language(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.one_of_each_group(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring domains, languages and sources closer to their target weights by repeating the scarce ones."""
    return mixing.mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts and decode the tokens again."""
    return bpe.encode_documents(docs)


STAGES = [
    ("quality classifier", quality),
    ("language ID", language),
    ("SimHash near-dedup", deduplicate),
    ("mixing to target weights", mix),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token ids of the selected documents: all stages in turn, applied to the table of documents."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), "stage-" + name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
