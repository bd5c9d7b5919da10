"""Technology stacks: sets of skills that postings name together."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.operators.matching import skill_set
from jobmart.sources.sinks import staged


def skill_bundles(dim: DataFrame, share: float = 0.001, postings: int = 2, size: int = 3) -> DataFrame:
    """Complete sets of at least ``size`` skills that enough postings name together.

    Enough is at least ``postings`` postings and at least ``share`` of all. A set is complete if no further skill is named by
    all of its postings. ``lift`` compares its share of the postings with what independent skills would
    have. Frequent sets are grown in parallel from prefix trees of the postings; their number, and with it the work,
    depends on how many skills such postings share, which the dictionary bounds.
    """
    total = dim.count()
    named = staged(dim.select(skill_set(F.col("skills_tech")).alias("items")).where(F.size("items") > 0), "skill-sets")
    least = max(postings, math.ceil(total * share - 1e-9))
    model = FPGrowth(minSupport=min(1.0, (least - 0.5) / max(named.count(), 1)))
    frequent = model.fit(named).freqItemsets.select(F.array_sort("items").alias("skills"), F.col("freq").alias("vagas"))
    frequent = staged(frequent.where((F.size("skills") >= size) & (F.col("vagas") >= least)), "frequent-sets")
    within = (frequent.select("vagas", "skills", F.explode("skills").alias("left_out")).where(F.size("skills") > size)
              .groupBy(F.array_remove("skills", F.col("left_out")).alias("skills")).agg(F.max("vagas").alias("larger")))
    complete = frequent.join(within, "skills", "left").where(F.col("larger").isNull() | (F.col("larger") < F.col("vagas")))
    single = named.select(F.explode("items").alias("skill")).groupBy("skill").agg((F.count(F.lit(1)) / total).alias("share"))
    chance = (complete.select("skills", F.explode("skills").alias("skill")).join(single, "skill")
              .groupBy("skills").agg(F.product("share").alias("chance")))
    return complete.join(chance, "skills").select("skills", "vagas", (F.col("vagas") / total / F.col("chance")).alias("lift"))
