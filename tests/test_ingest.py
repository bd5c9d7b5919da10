import datetime as dt
import json
import os

from jobmart.operators import ingest

PAGES_DDL = ("page_id BIGINT, source STRING, run_id BIGINT, modo STRING, page_offset BIGINT, "
             "fetched_at TIMESTAMP, http_status INT, body STRING")
MARKS_DDL = ("source STRING, ultima_data_publicacao STRING, total_vagas BIGINT, "
             "metadata STRUCT<modo: STRING, delta_path: STRING, particao: STRING>")


def _expected_field(name, value):
    if value is None:
        return None
    if name == "id":
        if isinstance(value, bool):
            return None
        if isinstance(value, int):
            return str(value)
        return value if isinstance(value, str) else None
    if name in ("companyId", "careerPageId"):
        return value if isinstance(value, int) and not isinstance(value, bool) else None
    if name in ("isRemoteWork", "disabilities"):
        return value if isinstance(value, bool) else None
    if name == "badges":
        if not isinstance(value, list):
            return None
        return [v if isinstance(v, str) else (None if v is None else json.dumps(v)) for v in value]
    return value if isinstance(value, str) else None


def _pages(spark, rows):
    return spark.createDataFrame(rows, PAGES_DDL)


def _body(records):
    return json.dumps({"data": records, "pagination": {}})


def test_marks_advance_and_carry_over(spark):
    valid = spark.createDataFrame(
        [("board", dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)),
         ("board", dt.datetime(2025, 7, 3, tzinfo=dt.timezone.utc))],
        "source STRING, published_at TIMESTAMP")
    marks = spark.createDataFrame(
        [("board", "2025-06-01T00:00:00-03:00", 5, ("incremental", None, None)),
         ("idle", "2025-05-01T10:00:00.5Z", 7, ("full", None, None)),
         ("broken", "not a date", 1, None)], MARKS_DDL)
    got = {r["source"]: r for r in ingest.new_marks(valid, marks).collect()}
    assert got["board"]["rows_loaded"] == 2 and got["board"]["mode"] == "incremental"
    assert got["board"]["high_water"].replace(tzinfo=None) == dt.datetime(2025, 7, 3)
    assert got["idle"]["rows_loaded"] == 7 and got["idle"]["mode"] == "full"
    assert got["broken"]["high_water"] is None and got["broken"]["mode"] is None
