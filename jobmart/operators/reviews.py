"""Reviews joined with what the reviewer saw: an as-of join in time buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Seconds of one bucket.
BUCKET = 3600
SEEN_COLUMNS = ["titulo", "descricao_limpa", "nivel", "area_principal"]


def reviewed_versions(reviews: DataFrame, silver: DataFrame, bucket: int = BUCKET) -> DataFrame:
    """Every review with the posting as the latest silver row of that time had it.

    Of the rows processed up to the review, the one ingested last counts, then the one processed last. A review
    from before the first row gets nulls; so does one without a time or posting. Of rows that tie in both times
    any may be taken, but always one whole row.

    Times are joined in two steps, so that the rows of one posting, however many, spread over its
    buckets: each bucket starts with the latest version of all earlier ones, and only rows of the review's own
    bucket are put in order with it. Texts stay out of both steps and are fetched for the versions seen only.
    """
    at = F.col("reviewed_at").cast("timestamp_ntz")
    in_bucket = lambda time: F.floor(F.unix_micros(time.cast("timestamp")) / (bucket * 1_000_000)).alias("bucket")
    asked = reviews.select("review_id", "vaga_id", at.alias("at"), in_bucket(at))
    loads = (silver.join(reviews.select("vaga_id").distinct(), "vaga_id", "left_semi").where("data_processamento is not null")
             .groupBy("vaga_id", F.col("data_processamento").alias("at")).agg(F.max("_horario_ingestao").alias("ingested"))
             .select("vaga_id", "at", in_bucket(F.col("at")), F.struct("ingested", "at").alias("version")))
    no_version = F.lit(None).cast(loads.schema["version"].dataType)

    buckets = (loads.select("vaga_id", "bucket", "version").unionByName(asked.select("vaga_id", "bucket", no_version.alias("version")))
               .groupBy("vaga_id", "bucket").agg(F.max("version").alias("version")))
    earlier = Window.partitionBy("vaga_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = buckets.select("vaga_id", "bucket", F.max("version").over(earlier).alias("carried"))

    in_time = Window.partitionBy("vaga_id", "bucket").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    both = loads.withColumn("review_id", F.lit(None).cast("long")).unionByName(asked.withColumn("version", no_version))
    own = both.withColumn("own", F.max("version").over(in_time)).where("review_id is not null")
    seen = (own.join(carried, ["vaga_id", "bucket"], "left")
            .select("review_id", "vaga_id", F.array_max(F.array("own", "carried")).alias("version"))
            .select("review_id", "vaga_id", F.col("version.ingested").alias("ingested"), F.col("version.at").alias("processed")))

    version = ["vaga_id", "ingested", "processed"]
    rows = silver.withColumnsRenamed({"_horario_ingestao": "ingested", "data_processamento": "processed"})
    rows = (rows.join(seen.select(*version).distinct(), version, "left_semi")
            .groupBy(*version).agg(F.any_value(F.struct(*SEEN_COLUMNS)).alias("row")))
    found = seen.join(rows, version).select("review_id", "row", "processed")
    return reviews.join(found, "review_id", "left").select(
        "review_id", "vaga_id", "reviewed_at", "nivel_revisado", "area_revisada", *[f"row.{c}" for c in SEEN_COLUMNS],
        F.col("processed").alias("data_processamento"))
