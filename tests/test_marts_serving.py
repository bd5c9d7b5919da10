import datetime as dt

from pyspark.sql import functions as F

from jobmart.operators import dedup, marts, serving
from jobmart.plans.serving import sync_table
from jobmart.schemas import DIM_DDL, SERVING_DDL
from jobmart.sources import sinks

def _current_postings(spark, rows):
    """Dimension rows, made up for the test: id, company, mode, level, area, month, technical and soft skills."""
    return spark.createDataFrame(
        [(key, "title", "text", company, "place", mode, level, area, False, None, dt.datetime(2026, month, 5), 2026, month, "url", tech, soft)
         for key, company, mode, level, area, month, tech, soft in rows], DIM_DDL)


def test_marts_count_mentions_and_companies(spark):
    postings = _current_postings(spark, [
        ("k1", "Alfa", "remoto", 1, "qa", 1, ["cypress"], []),
        ("k2", "Alfa", "remoto", 1, "qa", 1, ["cypress", "jest"], ["empatia"]),
        ("k3", "Beta", "remoto", 1, "qa", 1, [], ["empatia"]),
        ("k4", "Beta", "remoto", 1, "qa", 2, ["jest"], []),
        ("k5", None, "outro", 5, "design", 2, ["figma"], []),
    ])
    mentions = {(r.area_principal, r.nivel, r.skill): r.total_vagas for r in marts.skills_monitor(postings, dt.date(2026, 2, 28)).collect()}
    assert mentions == {("qa", 1, "cypress"): 2, ("qa", 1, "jest"): 2, ("qa", 1, "empatia"): 2, ("design", 5, "figma"): 1}
    trends = {(r.area_principal, r.mes): (r.novas_vagas, r.empresas_contratando) for r in marts.market_trends(postings).collect()}
    assert trends == {("qa", 1): (3, 2), ("qa", 2): (1, 1), ("design", 2): (1, 1)}


def test_top_skills_leave_out_rare_ones(spark):
    rows = [(f"k{n}", "Alfa", "remoto", 1, "qa", 1, ["jest"] if n else ["rare"], []) for n in range(150)]
    assert [(r.skill, r.est_count) for r in marts.top_skills_overall(_current_postings(spark, rows)).collect()] == [("jest", 149)]


def test_empty_company_name_is_a_company(spark):
    rows = [(name, name, "remoto", 1, "qa", 1, [], []) for name in ("", "Alfa")]
    assert marts.approx_market_trends(_current_postings(spark, rows)).first().empresas_contratando == 2


def test_versions_follow_each_other_and_writes_are_split(spark, tmp_path):
    rows = spark.range(3).withColumn("day", F.lit(1))
    path = f"file:{tmp_path}/versions"
    written = [sinks.commit_version(rows, path, ["day"]) for _ in range(2)]
    assert written == [f"{path}/v00000001", f"{path}/v00000002"] and sinks.read_versioned(spark, path, "id LONG, day INT").count() == 3
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        sinks.overwrite_partitioned(spark.range(300_000, numPartitions=6).withColumn("day", F.lit(1)), f"{tmp_path}/split", ["day"])
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(list((tmp_path / "split" / "day=1").glob("*.parquet"))) > 1  # one value, several tasks


def test_null_company_counts_as_one(spark):
    df = spark.createDataFrame(
        [(2025, 1, "dados", 3, "remoto", c) for c in ["A", "A", None]],
        "ano_publicacao INT, mes_publicacao TINYINT, area_principal STRING, nivel TINYINT, "
        "modalidade STRING, empresa STRING")
    assert marts.market_trends(df).collect()[0]["empresas_contratando"] == 2
    assert marts.approx_market_trends(df).collect()[0]["empresas_contratando"] == 2


def test_latest_per_key_uses_partial_group_limit(spark, sf001):
    from jobmart.sources.tables import read_table
    df = dedup.latest_per_key(read_table(spark, sf001, "bronze_postings"), "id", dedup.BRONZE_RECENCY)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert df.count() == df.select("id").distinct().count()


def test_number_rows_is_dense_and_ordered(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("v"))
    out = [r["position"] for r in marts.number_rows(df, [F.col("v").desc()]).orderBy(F.col("v").desc()).collect()]
    assert out == list(range(1, 1001))


def _serving(spark, rows):
    full = [(k, t, d, None, None, None, None, None, None, None, None, None, None, None) for k, t, d in rows]
    return spark.createDataFrame(full, SERVING_DDL)


def test_upsert_inserts_replaces_and_is_idempotent(spark, tmp_path):
    target = _serving(spark, [("1", "old1", "d"), ("2", "old2", "d")])
    batch = _serving(spark, [("2", "new2", "d"), ("3", "new3", "d"), ("4", None, "d")])
    first, rejected = sync_table(target, batch, str(tmp_path / "t"))
    assert rejected == 1
    second, _ = sync_table(first, batch, str(tmp_path / "t"))
    for result in (first, second):
        got = {r["vaga_id"]: r["titulo"] for r in result.collect()}
        assert got == {"1": "old1", "2": "new2", "3": "new3"}


def test_schema_evolution_adds_null_columns(spark):
    target = _serving(spark, [("1", "a", "d")])
    batch = _serving(spark, [("2", "b", "d")]).withColumn("ano_publicacao", F.lit(2025)) \
        .withColumn("mes_publicacao", F.lit(3).cast("tinyint"))
    out = {r["vaga_id"]: r for r in serving.upsert(target, batch).collect()}
    assert out["1"]["ano_publicacao"] is None and out["2"]["mes_publicacao"] == 3
    assert serving.upsert(target, batch).columns[-2:] == ["ano_publicacao", "mes_publicacao"]


def test_selection_without_matches_gets_a_header(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a")], "filter_id LONG, titulo STRING")
    sinks.write_csv(rows, f"{tmp_path}/csv", ["filter_id"])
    sinks.add_empty_csv(spark, f"{tmp_path}/csv", ["filter_id=1", "filter_id=2"], ["titulo"])
    read = lambda key: spark.read.option("header", True).csv(f"{tmp_path}/csv/filter_id={key}")
    assert (read(1).count(), read(2).count(), read(2).columns) == (1, 0, ["titulo"])


def test_facet_without_its_column_is_skipped(spark, sf001):
    from jobmart.operators import reports
    from jobmart.sources.tables import read_table
    filters = read_table(spark, sf001, "report_filters")
    postings = spark.createDataFrame([("k", "nowhere")], "vaga_id STRING, local STRING")
    assert reports.facet_filter(postings, filters).count() == filters.count()


def test_more_selections_than_one_broadcast_holds(spark, sf001, monkeypatch):
    from jobmart.operators import ingest
    from jobmart.plans import reports
    whole = sorted(map(tuple, reports.keyword_screen(spark, sf001).collect()))
    monkeypatch.setattr(ingest, "BROADCAST_ROWS", 3)
    assert sorted(map(tuple, reports.keyword_screen(spark, sf001).collect())) == whole


def test_overview_holds_the_single_reports(spark, sf001):
    from jobmart.plans import reports
    overview = reports.dashboard_overview(spark, sf001)
    for job in (reports.kpi_summary, reports.distinct_skills, reports.work_mode_kpis):
        single = job(spark, sf001)
        assert sorted(map(repr, overview.select(*single.columns).collect())) == sorted(map(repr, single.collect()))
