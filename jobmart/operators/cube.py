"""Monthly market cube from stored sketches, so that a new day never rereads old ones."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = {"area_principal": "por_area", "nivel": "por_nivel", "modalidade": "por_modalidade"}
MONTH = ["ano", "mes"]
#: Sketches of 2^14 buckets are off by 0.7 % as a rule, and exact for small sets.
PRECISION = 14


def day_cells(silver: DataFrame, precision: int = PRECISION) -> DataFrame:
    """The finest cells of each ingestion day, with sketches of their postings and companies."""
    company = F.coalesce(F.concat(F.lit("="), "empresa"), F.lit("none"))  # sketches skip nulls and empty texts
    return silver.groupBy("_partition_date", F.col("ano_publicacao").alias("ano"), F.col("mes_publicacao").alias("mes"), *DIMENSIONS).agg(
        F.hll_sketch_agg(F.concat(F.lit("="), "vaga_id"), precision).alias("vagas"), F.hll_sketch_agg(company, precision).alias("empresas"))


def market_cube(cells: DataFrame) -> DataFrame:
    """Distinct postings and companies of each month for every subset of area, level and work mode.

    ``por_`` columns tell a dimension that doesn't take part from one whose value is null. Sketches of
    any days merge, in any order, to the same result as one sketch over all of their rows.
    """
    subsets = [[*MONTH, *chosen] for n in range(len(DIMENSIONS), -1, -1) for chosen in combinations(DIMENSIONS, n)]
    merged = cells.groupingSets(subsets, *MONTH, *DIMENSIONS).agg(
        *[(F.grouping(c) == 0).alias(flag) for c, flag in DIMENSIONS.items()],
        *[F.hll_sketch_estimate(F.hll_union_agg(c)).alias(c) for c in ("vagas", "empresas")])
    return merged.select(*MONTH, *DIMENSIONS.values(), *DIMENSIONS, "vagas", "empresas")
