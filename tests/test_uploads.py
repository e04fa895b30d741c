"""Reports on uploads: per file, as a stream, and by what they changed."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq

from tablesense.operators.quality import quality_score
from tablesense.operators.snapshots import snapshot_changes
from tablesense.plans import model_log_jobs
from tablesense.sources.tables import read_table


def test_snapshot_changes_counts_values_and_records(spark):
    schema = "record_id long, note string, glucose double"
    a = spark.createDataFrame([(1, "x", 1.0), (2, "y", float("nan")), (3, None, 3.0), (4, "z", 4.0)], schema)
    b = spark.createDataFrame([(1, "X", 1.0), (2, "y", None), (3, "n", None), (5, "z", 4.0)], schema)
    as_dict = lambda df: {r[0]: tuple(r)[1:] for r in df.collect()}
    assert as_dict(snapshot_changes(a, b)) == {"*": (2, 1, 1), "note": (2, 0, 1), "glucose": (1, 1, 0)}
    assert as_dict(snapshot_changes(b, a)) == {"*": (2, 1, 1), "note": (2, 1, 0), "glucose": (1, 0, 1)}
    assert as_dict(snapshot_changes(a, a)) == dict.fromkeys(("*", "note", "glucose"), (0, 0, 0))
    assert as_dict(snapshot_changes(a.limit(0), a.limit(0)))["*"] == (0, 0, 0)


def test_next_run_is_compared_with_the_statistics_of_this_one(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="tablesense-memory-")
    run = lambda day: {r.column_name: r for r in model_log_jobs.memory_update_drift(
        spark, odd_dir, out, dt.datetime(2099, 1, day)).collect()}
    first, second = run(1), run(2)
    assert any(r.drift_score > 0 for r in first.values())
    assert all(r.drift_score == 0 and r.prev_mean == first[c].mean for c, r in second.items())
    assert run(2) == second
