"""Learned classifiers of seniority and job area, trained on reviewer labels.

A Spark ML pipeline (tokenizer, hashed term frequencies, IDF, multinomial
naive Bayes) is fitted on the reviewed postings and applied to every
current posting. Training and scoring are distributed; hashing keeps the
feature space fixed however large the vocabulary grows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobmart.operators import marts
from jobmart.operators.reviews import reviewed_versions
from jobmart.plans.common import table
from jobmart.sources.sinks import staged

NUM_FEATURES = 1 << 16
#: Reviews before it train the classifiers that later reviews test.
CUT = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
WORD = r"[\p{L}\p{Nd}]+"


def review_labels(reviews: DataFrame, label_col: str) -> DataFrame:
    """The latest non-null label of each reviewed posting."""
    labelled = reviews.where(F.col(label_col).isNotNull())
    w = Window.partitionBy("vaga_id").orderBy(F.col("reviewed_at").desc(), F.col("review_id").desc())
    latest = labelled.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return latest.select("vaga_id", F.col(label_col).cast("string").alias("label_text"))


def with_text(dim: DataFrame) -> DataFrame:
    return dim.withColumn("text", F.concat_ws(" ", F.coalesce("titulo", F.lit("")),
                                              F.coalesce("descricao_limpa", F.lit(""))))


def text_classifier(label_col: str = "label") -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="label_text", outputCol=label_col, handleInvalid="keep"),
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{Nd}]+", toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=NUM_FEATURES),
        IDF(inputCol="tf", outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol=label_col, modelType="multinomial", smoothing=1.0),
    ])


def train_and_predict(dim: DataFrame, reviews: DataFrame, label_col: str) -> DataFrame:
    """(vaga_id, predicted label text, confidence) for every posting of ``dim``."""
    docs = with_text(dim)
    train = docs.join(review_labels(reviews, label_col), "vaga_id")
    if train.isEmpty():
        return docs.select("vaga_id", F.lit(None).cast("string").alias("predicted"),
                           F.lit(None).cast("double").alias("confidence"))
    model = text_classifier().fit(train)
    labels = model.stages[0].labelsArray[0]
    scored = model.transform(docs)
    lookup = F.array(*[F.lit(x) for x in labels])
    idx = F.col("prediction").cast("int")
    predicted = F.when(idx < len(labels), F.element_at(lookup, idx + 1))
    confidence = F.array_max(vector_to_array(F.col("probability")))
    return scored.select("vaga_id", predicted.alias("predicted"), confidence.alias("confidence"))


def learned_seniority_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted seniority code for every current posting, learned from reviews."""
    dim = marts.dim_postings(table(spark, data_dir, "silver_postings"))
    out = train_and_predict(dim, table(spark, data_dir, "posting_reviews"), "nivel_revisado")
    return out.select("vaga_id", F.col("predicted").cast("tinyint").alias("nivel_previsto"),
                      F.col("confidence").alias("confianca"))


def learned_area_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted primary area for every current posting, learned from reviews."""
    dim = marts.dim_postings(table(spark, data_dir, "silver_postings"))
    out = train_and_predict(dim, table(spark, data_dir, "posting_reviews"), "area_revisada")
    return out.select("vaga_id", F.col("predicted").alias("area_prevista"),
                      F.col("confidence").alias("confianca"))


def sparse_classifier() -> Pipeline:
    """Learns the few words that decide a label; words of the title and of the description are kept apart."""
    return Pipeline(stages=[
        StringIndexer(inputCol="label_text", outputCol="label", stringOrderType="alphabetAsc"),
        HashingTF(inputCol="words", outputCol="features", numFeatures=NUM_FEATURES, binary=True),
        LogisticRegression(family="multinomial", regParam=0.01, elasticNetParam=1.0, standardization=False, maxIter=60),
    ])


def _title_and_text_words(title: str, text: str):
    found = lambda c: F.regexp_extract_all(F.lower(F.coalesce(c, F.lit(""))), F.lit(WORD), F.lit(0))
    return F.concat(F.transform(found(title), lambda w: F.concat(F.lit("title "), w)), found(text))


def backtest(versions: DataFrame, label_column: str, rule_column: str, cut: dt.datetime = CUT) -> DataFrame:
    """How many later reviews a classifier trained on earlier ones gets right, and how many the dictionary rules did.

    ``versions`` has reviews with the posting as it stood. Reviews without a label or a version don't count, and neither do later
    reviews of a posting that trained the classifier. Returns ``rotulo``, ``avaliadas``, ``acertos_regra`` and
    ``acertos_modelo``, which is null if no review is early enough to learn from.
    """
    rows = staged(versions.where(F.col(label_column).isNotNull() & F.col("data_processamento").isNotNull()).select(
        "vaga_id", F.col(label_column).cast("string").alias("label_text"), F.col(rule_column).cast("string").alias("rule"),
        (F.col("reviewed_at") < F.lit(cut)).alias("early"), _title_and_text_words("titulo", "descricao_limpa").alias("words")), "reviews")
    early = rows.where("early")
    later = rows.where("not early").join(early.select("vaga_id").distinct(), "vaga_id", "left_anti")
    right = F.lit(None).cast("bigint")
    labels = [r.label_text for r in early.select("label_text").distinct().orderBy("label_text").collect()]  # levels or areas: a handful
    if len(labels) == 1:
        right = F.count_if(F.col("label_text") == labels[0])
    elif labels:
        indexer, *steps = sparse_classifier().fit(early).stages
        for step in steps:
            later = step.transform(later)
        known = F.array(*map(F.lit, indexer.labelsArray[0]))
        right = F.count_if(F.col("label_text") == F.element_at(known, F.col("prediction").cast("int") + 1))
    return later.groupBy(F.col("label_text").alias("rotulo")).agg(
        F.count("*").alias("avaliadas"), F.count_if(F.col("label_text") == F.col("rule")).alias("acertos_regra"), right.alias("acertos_modelo"))


def classifier_backtest(spark: SparkSession, data_dir: str, cut: dt.datetime = CUT) -> DataFrame:
    """Learned level and area classifiers against the dictionary rules, on reviews made after ``cut``."""
    versions = staged(reviewed_versions(table(spark, data_dir, "posting_reviews"), table(spark, data_dir, "silver_postings")), "versions")
    level = backtest(versions, "nivel_revisado", "nivel", cut).select(F.lit("nivel").alias("alvo"), "*")
    return level.unionByName(backtest(versions, "area_revisada", "area_principal", cut).select(F.lit("area").alias("alvo"), "*"))
