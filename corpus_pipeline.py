"""From raw documents to packed training sequences, in stages.

Each stage takes the documents that the one before kept, as a table with the columns of
``documents``, and its own decisions take effect. The last returns the packed pieces.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.llm.languages import UNKNOWN, fit_languages, identify_languages
from jobmart.llm.near_duplicates import near_duplicates
from jobmart.llm.packing import pack_documents
from jobmart.llm.pseudonyms import pseudonymise
from jobmart.llm.quality import fit_quality, measure, score_quality
from jobmart.llm.queries import GOOD_QUALITY, pseudonym_key
from jobmart.llm.tables import read, send_few_rows, stored
from jobmart.operators.graph import large_join


def _rows(docs: DataFrame) -> DataFrame:
    """Documents with a column ``row`` that holds all of each, so that a verdict comes with its row and needs no join."""
    return docs.withColumn("row", F.struct(*docs.columns))


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that can be told; texts without any letters go."""
    send_few_rows(spark)
    return identify_languages(_rows(docs), fit_languages(docs), "row").where(F.col("lang_pred") != UNKNOWN).select("row.*")


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the labelled ones, doesn't reject."""
    send_few_rows(spark)
    labels = read(spark, data_dir, "labels").select("doc_id", "quality")
    model = fit_quality(measure(docs).join(labels, "doc_id"))
    return score_quality(measure(_rows(docs), "row"), model, "row").where(F.col("score") >= GOOD_QUALITY).select("row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates. Rows are told apart by a number, as ids may repeat or be null."""
    send_few_rows(spark)
    rows = stored(docs.withColumn("row", F.monotonically_increasing_id()), "rows")
    copies = near_duplicates(rows, "row").where(~F.col("kept")).select("row")
    return large_join(rows, stored(copies, "copies"), "row", "left_anti").select(*docs.columns)


def without_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal data replaced by pseudonyms."""
    send_few_rows(spark)
    return (pseudonymise(docs, pseudonym_key(spark)).withColumn("n_chars", F.length("text").cast("long"))
            .select(*docs.columns))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' pieces in training sequences."""
    send_few_rows(spark)
    return pack_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", one_of_each),
    ("private data", without_private_data),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written and read again."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"stage-{name.replace(' ', '-')}")
    return docs
