"""Runnable jobs over the tables of a data folder. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.llm.hard_negatives import hard_negatives
from jobmart.llm.languages import fit_languages, identify_languages
from jobmart.llm.licenses import license_scan
from jobmart.llm.near_duplicates import near_duplicates
from jobmart.llm.packing import pack_documents
from jobmart.llm.page_text import extract_text
from jobmart.llm.product_search import top_products
from jobmart.llm.pseudonyms import pseudonymise
from jobmart.llm.quality import fit_quality, measure, score_quality
from jobmart.llm.sharding import shuffled_shards
from jobmart.llm.subwords import decode_ids, encode_texts
from jobmart.llm.tables import read, stored
from jobmart.llm.vector_duplicates import similar_vectors
from jobmart.llm.vectors import usable
from jobmart.llm.whitening import fit_whitening, whiten

#: The session setting that holds the secret of pseudonyms. Without it, each run has its own.
KEY_SETTING = "spark.jobmart.pseudonym.key"
#: Texts scored below this are of low quality.
GOOD_QUALITY = 0.3
WHITENED_DDL = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
                "identity_error double")


def pseudonym_key(spark: SparkSession) -> bytes:
    key = spark.conf.get(KEY_SETTING, None)
    return key.encode() if key else secrets.token_bytes(32)


def _in_part(parts: int, part: int) -> Column:
    """Whether a document's id falls into one of several equal parts; held-out rows are chosen so."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best inner products of every twentieth vector, on a grid of 64 steps a unit."""
    vectors = read(spark, data_dir, "embeddings").where(usable("embedding") & F.col("vec_id").isNotNull())
    vectors = vectors.select(F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector"))
    return top_products(vectors.where("id % 20 = 0"), vectors, 20).withColumnRenamed("item_id", "vec_id")


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return license_scan(read(spark, data_dir, "documents"))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read(spark, data_dir, "pages"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, packed into sequences of at most 1024 tokens."""
    return pack_documents(read(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document; a fifth of the labels is held out."""
    measured = stored(measure(read(spark, data_dir, "documents")), "statistics").withColumn("held_out", _in_part(5, 0))
    labels = read(spark, data_dir, "labels").select("doc_id", "quality")
    model = fit_quality(measured.where("doc_id is not null and not held_out").join(labels, "doc_id"))
    return (score_quality(measured, model).withColumn("held_out", _in_part(5, 0))
            .select("doc_id", "held_out", "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted")))


def private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with personal data replaced by pseudonyms, and what was replaced."""
    return pseudonymise(read(spark, data_dir, "documents").select("doc_id", "text"), pseudonym_key(spark))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.93 or more."""
    return similar_vectors(read(spark, data_dir, "embeddings"), cosine=0.93)


def subword_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's piece ids, and the text that they decode to."""
    encoded = encode_texts(read(spark, data_dir, "documents"))
    return decode_ids(encoded).select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", "text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The languages of every document; a quarter of the documents is held out."""
    documents = read(spark, data_dir, "documents")
    model = fit_languages(documents.where(F.col("doc_id").isNotNull() & ~_in_part(4, 2)))
    return (identify_languages(documents, model).withColumn("held_out", _in_part(4, 2))
            .select("doc_id", "held_out", "lang_pred", "score", "languages"))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their runs of four words."""
    return near_duplicates(read(spark, data_dir, "documents"), shingle_words=4, similarity=0.8)


def negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector and its five best positives, on a grid of 256 steps a unit.

    A seventh of the labels is moved on by one first, so that some positives and negatives are wrong on purpose.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = (read(spark, data_dir, "embeddings").where(usable("embedding") & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
            .select(F.col("vec_id").alias("id"), label.cast("long").alias("label"),
                    F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector")))
    return hard_negatives(rows, F.col("id") % 100 == 0)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32 leading whitened components of every embedding, on a grid of 64 steps a unit far from the origin."""
    rows = stored(read(spark, data_dir, "embeddings").where(usable("embedding"))
                  .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64) + 1_000_000).alias("vector")), "grid")
    model = fit_whitening(rows, 32)
    if model is None:
        return spark.createDataFrame([], WHITENED_DDL)
    sums = rows.agg(*[F.sum(F.get("vector", F.lit(k))) for k in range(len(model.near))]).first()
    apart = F.zip_with("vector", F.array(*[F.lit(x).cast("long") for x in sums]), lambda x, total: x * model.n - total)
    explained = F.array(*[F.lit(float(x / model.total_variance)) for x in model.variances])
    return (whiten(rows, model).where("whitened is not null")
            .select("vec_id", F.aggregate(apart, F.lit(0).cast("long"), lambda s, x: s + x * x).alias("deviation"), F.posexplode("whitened").alias("at", "value"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                    F.col("value").alias("whitened"), F.get(explained, "at").alias("explained"), F.lit(model.identity_error).alias("identity_error")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document and its slot there, in a reproducible shuffle over 16 shards."""
    text = F.coalesce("text", F.lit(""))
    documents = read(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("hash"))
    order = [F.col(c) for c in ("doc_id", "hash", "text_crc32", "size")]
    return (shuffled_shards(documents, order, 16)
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "number"))
