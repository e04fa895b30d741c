"""The end-to-end report writes every section, and its shared-statistics sections equal the
standalone jobs."""

import glob
import tempfile

from compare import rows_equal
from tablesense.plans import report_jobs as RP
from tablesense.plans import screening_jobs as S


def test_full_report_sections_match_jobs(spark, sf001):
    out = tempfile.mkdtemp(prefix="tablesense-report-")
    sections = {r["section"]: r for r in RP.full_analysis_report(spark, sf001, out, train_models=False).collect()}
    assert {"profile", "issues_raw", "quality_score", "data_health", "ml_readiness", "decisions",
            "export_predictions", "snapshot", "drift"} <= set(sections)
    for name, job in (("profile", S.column_profile), ("issues_raw", S.issue_list),
                      ("quality_score", S.quality_score), ("ml_readiness", S.ml_readiness)):
        stored = spark.read.parquet(sections[name]["path"])
        expect = job(spark, sf001)
        cols = expect.columns
        ok, why = rows_equal(stored.select(*cols).collect(), [tuple(r) for r in expect.collect()], cols)
        assert ok, (name, why)


def test_each_run_gets_one_file_a_section(spark, sf001):
    out = tempfile.mkdtemp(prefix="tablesense-sections-")
    sections = {r["section"]: r for r in RP.report_sections_write(spark, sf001, out).collect()}
    runs = {r[0] for r in spark.read.parquet(f"{sf001}/model_runs.parquet").select("run_id").distinct().collect()}
    for name, section in sections.items():
        files = glob.glob(f"{section['path']}/run_id=*/*.parquet")
        assert len(files) == len({f.rsplit("/", 2)[1] for f in files}) == len(runs), name
        assert spark.read.parquet(section["path"]).count() == section["rows"], name


def test_runs_are_dealt_over_tasks_and_large_ones_over_several(spark, monkeypatch):
    monkeypatch.setattr(RP, "FILE_RECORDS", 100)
    rows = spark.range(1000).selectExpr("if(id < 600, 0, id % 20) AS run_id", "id AS idx")
    tasks = lambda df: {tuple(r) for r in df.selectExpr("run_id", "spark_partition_id()").distinct().collect()}
    found = tasks(RP._together(rows, rows))
    assert len([t for r, t in found if r == 0]) > 1 and len(found) - len([t for r, t in found if r == 0]) == 19
    grouped = tasks(RP._together(rows.groupBy("run_id").count(), rows))
    assert len(grouped) == 20 and len({t for _, t in grouped}) > 1
    assert RP._together(rows, rows).exceptAll(rows).isEmpty()


def test_rows_of_a_store_written_before_are_counted_with_it(spark):
    out = tempfile.mkdtemp(prefix="tablesense-store-")
    write = lambda day, n: RP._write_sections(spark, {"s": spark.range(n).selectExpr("id", f"{day} AS day")}, out, {"s": ["day"]}).first()["rows"]
    assert (write(1, 3), write(2, 4), write(2, 0)) == (3, 7, 7)
