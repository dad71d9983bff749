"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables folder) and returns a table; `run` writes it as Parquet in the
shared folder and reads it again, so that a lost executor costs one stage's tasks at most. All stages but
the last return the columns of documents.

Every stage takes nulls in any column, repeated rows, very long texts and empty tables. A null source or
language is a value of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pushlens.llm.curriculum import training_order
from pushlens.llm.line_templates import without_recurring_lines
from pushlens.llm.near_duplicates import one_of_each_group
from pushlens.llm.outliers import without_outliers
from pushlens.llm.packing import pack_documents
from pushlens.llm.queries import CONTEXT, documents
from pushlens.llm.storage import stored


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or lie far from their language and source.

    Null, empty and very short texts fail. Repeated rows are judged one by one.
    """
    return without_outliers(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines whose template recurs across documents.

    Documents whose lines all recur and copies of other documents stay whole; null and empty texts stay as they are.
    """
    return without_recurring_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id.

    Of rows that share id and text, one stays. Null texts and those without words are no duplicates.
    """
    return one_of_each_group(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents to the sources' target weights, in the order of training.

    A document is taken up to three times. Null texts and those without words are not taken; a source's
    documents come in the order of a hash, so ties and repeated rows fall together.
    """
    return training_order(docs)


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of the context's length.

    Longer documents are cut into pieces; a null or empty text has its end token alone; repeated rows are placed each.
    """
    return pack_documents(docs, ["doc_id"], CONTEXT)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicate removal", near_dedup),
    ("source mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the stages to the documents of a folder."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
