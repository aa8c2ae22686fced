"""The end-to-end refresh: publishing, idempotence, failed runs and restarts."""

import pytest
from pyspark.sql import functions as F

from civitas.operators.quality import QualityCheckFailed
from civitas.plans import warehouse
from civitas.plans.summaries import run_city_summary, run_state_summary
from civitas.schemas import BUSINESSES, CITY_SUMMARY, PUBLISHED_TABLES, STATE_SUMMARY, USERS
from tests.oracle import data_dir


def _published(spark, out):
    wh = warehouse.Warehouse(spark, out)
    return {spec.name: sorted(map(tuple, wh.table(spec.name).collect()), key=str) for spec in PUBLISHED_TABLES}


def test_refresh_publishes_seven_tables_and_two_exports(spark, tmp_path):
    root, out = data_dir("odd"), str(tmp_path / "wh")
    counts = {r.table_name: r.row_count for r in warehouse.full_refresh(spark, root, out).collect()}
    assert list(counts) == [s.name for s in PUBLISHED_TABLES]
    assert counts["state_summary"] == run_state_summary(spark, root).count()
    assert counts["city_summary"] == run_city_summary(spark, root).count()
    exported = warehouse.Warehouse(spark, out).export(STATE_SUMMARY)
    expected = run_state_summary(spark, root)
    assert exported.exceptAll(expected).count() == 0 and expected.exceptAll(exported).count() == 0
    assert warehouse.Warehouse(spark, out).export(CITY_SUMMARY).count() == counts["city_summary"]


def test_running_twice_equals_running_once(spark, tmp_path):
    root, out = data_dir("sf0.001"), str(tmp_path / "wh")
    warehouse.full_refresh(spark, root, out)
    once = _published(spark, out)
    warehouse.full_refresh(spark, root, out)
    assert _published(spark, out) == once
    assert warehouse.Warehouse(spark, out).export(STATE_SUMMARY).count() == len(once["state_summary"])


def _copy_sources(spark, root, target, broken: str | None = None):
    for name in ("business_records", "review_records", "reviewer_records", "city_demographics", "tax_ranks"):
        df = spark.read.parquet(f"{root}/{name}.parquet")
        if name == broken == "review_records":
            df = df.withColumn("stars", F.when(F.col("review_id") == F.lit(df.first().review_id), None).otherwise(F.col("stars")))
        if name == broken == "business_records":
            df = df.withColumn("name", F.when(F.col("business_id") == F.lit(df.first().business_id), None).otherwise(F.col("name")))
        df.write.parquet(f"{target}/{name}.parquet")


@pytest.mark.parametrize("broken,error", [("review_records", QualityCheckFailed), ("business_records", Exception)])
def test_failed_run_leaves_earlier_outputs_intact(spark, tmp_path, broken, error):
    good, bad, out = str(tmp_path / "good"), str(tmp_path / "bad"), str(tmp_path / "wh")
    _copy_sources(spark, data_dir("sf0.001"), good)
    _copy_sources(spark, data_dir("odd"), bad, broken=broken)
    warehouse.full_refresh(spark, good, out)
    before = _published(spark, out)
    exported = sorted(map(tuple, warehouse.Warehouse(spark, out).export(CITY_SUMMARY).collect()), key=str)
    with pytest.raises(error):
        warehouse.full_refresh(spark, bad, out)
    assert _published(spark, out) == before
    assert sorted(map(tuple, warehouse.Warehouse(spark, out).export(CITY_SUMMARY).collect()), key=str) == exported
    assert len(warehouse.Warehouse(spark, out).abandoned_runs()) == 1


def test_restart_after_a_stopped_run(spark, tmp_path):
    root, out, clean = data_dir("odd"), str(tmp_path / "wh"), str(tmp_path / "clean")
    wh = warehouse.Warehouse(spark, out)
    run_id = wh.start_run()
    sources = warehouse.read_sources(spark, root)
    for spec in (BUSINESSES, USERS):
        wh.stage(run_id, spec.name, warehouse.load(sources[spec.name], spec))
    sources[BUSINESSES.name].limit(3).write.mode("overwrite").csv(f"{out}/state_summary")
    restarted = warehouse.full_refresh(spark, root, out).collect()
    assert restarted == warehouse.full_refresh(spark, root, clean).collect()
    assert _published(spark, out) == _published(spark, clean)
    a, b = warehouse.Warehouse(spark, out).export(STATE_SUMMARY), warehouse.Warehouse(spark, clean).export(STATE_SUMMARY)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_a_failed_export_changes_nothing(spark, tmp_path, monkeypatch):
    out = str(tmp_path / "wh")
    warehouse.full_refresh(spark, data_dir("sf0.001"), out)
    tables, wh = _published(spark, out), warehouse.Warehouse(spark, out)
    exports = [wh.export(spec).collect() for spec in (STATE_SUMMARY, CITY_SUMMARY)]
    export = warehouse.export_table

    def fail_on_cities(df, path, sep=","):
        if path.endswith(CITY_SUMMARY.name):
            raise OSError("made-up failure")
        return export(df, path, sep)

    monkeypatch.setattr(warehouse, "export_table", fail_on_cities)
    with pytest.raises(OSError):
        warehouse.full_refresh(spark, data_dir("odd"), out)
    assert _published(spark, out) == tables
    assert [wh.export(spec).collect() for spec in (STATE_SUMMARY, CITY_SUMMARY)] == exports
