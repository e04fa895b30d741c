"""Unit tests on small hand-made tables: ordering helpers (with hot groups forced to split),
intake parsing, the merge rules, coercion, recommendation bands and the writers."""

import datetime as dt
import hashlib
import os
import random
import tempfile

from pyspark.sql import functions as F

from tablesense import sinks
from tablesense.functions.exprs import number_text
from tablesense.operators import clean as C
from tablesense.operators import profile as P
from tablesense.operators.records import hash_split


def _rows(n=3000, hot="a", seed=7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        g = hot if rnd.random() < 0.6 else rnd.choice("bcd")
        out.append((g, rnd.randint(0, 500), i, float(rnd.random())))
    return out


# Intake lines below are made up for the test, including the broken ones.
HEADER = b"record_id,patient_id,site_id,visit_date,glucose,bmi,bloodpressure,age,insulin,diabetes_status,triage,note"


def _lines(spark):
    ts = dt.datetime(2025, 1, 1, 8, 0, 0)
    rows = [
        (1, 10, "a.csv", "csv", 1, HEADER),
        (2, 10, "a.csv", "csv", 2, b'5,7,3,2025-01-01,120.5,30.1,130,45,,yes,routine,"caf\xe9, ok"'),
        (3, 10, "a.csv", "csv", 3, b""),
        (4, 10, "a.csv", "csv", 4, HEADER),
        (5, 10, "a.csv", "csv", 5, b"6,7,3,2025-01-02,high,30,130,45,,no,routine,x"),
        (6, 10, "a.csv", "csv", 6, b"7,7,3,2025-01-02,100,30"),
        (7, 11, "b.jsonl", "jsonl", 1, b'{"record_id": 8, "glucose": 99.5, "age": 40, "note": null}'),
        (8, 11, "b.jsonl", "jsonl", 2, b'{"record_id": 9, "glucose": 1'),
        (9, 12, "c.tsv", "tsv", 1, b"10\t\t4\t01/02/2025\t\t\t\t\t\t0\turgent\tnote"),
        (9, 12, "c.tsv", "tsv", 1, b"10\t\t4\t01/02/2025\t\t\t\t\t\t0\turgent\tnote"),
        (11, 12, "c.tsv", "tsv", 3, b"12\t\t4\t01/02/2025\t\t\t\t \t\t0\turgent\tblank age"),
        (10, 12, "c.tsv", "tsv", 2, b"\t1\t4\t\t\t\t\t\t\t\t\t"),
    ]
    return spark.createDataFrame([(a, b, c, d, e, bytearray(f), ts + dt.timedelta(seconds=a)) for a, b, c, d, e, f in rows],
                                 "line_id long, file_id long, file_name string, file_format string, line_no long, "
                                 "raw_line binary, received_ts timestamp_ntz")


def test_coercion_rules(spark):
    # Made-up values covering the accepted and rejected number and date forms.
    df = spark.createDataFrame(
        [("1e3", "2025-01-02"), (" 12 ", "02/01/2025"), ("1.0d", "31/02/2025"), ("1_000", "2025-01-02 10:00:00"),
         (".5", "unknown"), (None, None), ("7.", "")], "amount string, visit_date string")
    out, report = C.coerce_types(df)
    rows = out.collect()
    assert dict(out.dtypes) == {"amount": "double", "visit_date": "timestamp_ntz"}
    assert [r["amount"] for r in rows] == [1000.0, 12.0, None, None, 0.5, None, 7.0]
    assert rows[1]["visit_date"] == dt.datetime(2025, 1, 2) and rows[2]["visit_date"] is None
    assert {r["column_name"] for r in report.collect()} == {"amount", "visit_date"}


def test_histogram_constant_column_and_profile_of_empty_table(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (float("nan"),), (None,)], "glucose double")
    h = P.histogram_bins(df, 30).orderBy("bin").collect()
    assert len(h) == 30 and h[0]["lower"] == 4.5 and sum(r["count"] for r in h) == 2 and h[15]["count"] == 2
    empty = spark.createDataFrame([], "glucose double, note string")
    prof = {r["column_name"]: r for r in P.column_profile(empty).collect()}
    assert prof["glucose"]["null_share"] is None and prof["note"]["distinct_count"] == 0


def test_numbers_are_written_without_exponent(spark):
    shown = {1e-4: "0.0001", -1.2345678901234e-5: "-0.000012345678901234", 12345678.9: "12345678.9", 0.25: "0.25",
             3e7: "30000000.0", 0.0: "0.0", 2.0: "2.0", float("inf"): "Infinity"}
    df = spark.createDataFrame([(x,) for x in [*shown, None, float("nan")]], "x double")
    got = [r[0] for r in df.select(number_text(F.col("x"))).collect()]
    assert got == [*shown.values(), None, "NaN"]


def test_hash_split_is_md5_of_decimal_key(spark):
    keys = [0, 7, 123456789012, 7000000000003]
    got = {r["record_id"]: r["split"] for r in hash_split(spark.createDataFrame([(k,) for k in keys],
                                                                                "record_id long")).collect()}
    for k in keys:
        assert got[k] == ("test" if hashlib.md5(str(k).encode()).hexdigest()[:2] < "33" else "train")


def test_replace_table_and_partition_rerun(spark):
    base = tempfile.mkdtemp(prefix="tablesense-test-")
    t1 = spark.createDataFrame([(1, "a")], "k long, v string")
    t2 = spark.createDataFrame([(2, "b"), (3, "c")], "k long, v string")
    sinks.replace_table(t1, os.path.join(base, "t"))
    sinks.replace_table(t2, os.path.join(base, "t"))
    assert sorted(r["k"] for r in sinks.read_current(spark, os.path.join(base, "t")).collect()) == [2, 3]
    snap = t2.withColumn("snapshot_id", F.lit("20250101_000000"))
    sinks.write_partitions(snap, os.path.join(base, "s"), ["snapshot_id"])
    sinks.write_partitions(snap, os.path.join(base, "s"), ["snapshot_id"])
    other = t1.withColumn("snapshot_id", F.lit("20250102_000000"))
    sinks.write_partitions(other, os.path.join(base, "s"), ["snapshot_id"])
    assert spark.read.parquet(os.path.join(base, "s")).count() == 3


def test_exact_quantiles_bucketed_path_matches_numpy(spark):
    import numpy as np

    from tablesense.functions.quantiles import exact_quantiles

    rnd = random.Random(3)
    rows = []
    for i in range(4000):
        g = "hot" if i % 3 else rnd.choice(["a", "b"])
        v = 7.0 if (g == "hot" and i % 5 == 0) else float(rnd.randint(0, 900)) / 3
        rows.append((g, v if i % 17 else None))
    df = spark.createDataFrame(rows, "g string, x double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = {r["g"]: [r[f"q{i}"] for i in range(len(probs))]
           for r in exact_quantiles(df, ["g"], "x", probs, direct_limit=500, rows_per_bucket=60).collect()}
    for g in ("hot", "a", "b"):
        vals = np.array([v for k, v in rows if k == g and v is not None])
        expect = np.percentile(vals, [p * 100 for p in probs], method="linear")
        assert np.allclose(got[g], expect, rtol=0, atol=1e-9), (g, got[g], expect)


def test_exact_quantiles_count_equal_values_before_ordering(spark, monkeypatch):
    """A value that fills most of a column is one row of the table from which ranks are drawn."""
    import numpy as np

    from tablesense.functions import quantiles

    seen, keep = [], getattr(quantiles, "stored", None)
    monkeypatch.setattr(quantiles, "stored", lambda df, name: seen.append(keep(df, name)) or seen[-1], raising=False)
    vals = [5.0] * 3000 + [float(i % 400) - 50 for i in range(1500)]
    df = spark.createDataFrame([("a", v) for v in vals], "g string, x double")
    got = quantiles.exact_quantiles(df, ["g"], "x", [0.1, 0.25, 0.9, 0.999], direct_limit=500, rows_per_bucket=60).first()
    assert np.allclose(got[1:], np.percentile(vals, [10, 25, 90, 99.9]))
    assert [t.count() for t in seen] == [400]


def test_snapshot_rerun_replaces_its_partition(spark, sf001):
    from tablesense.plans import model_log_jobs as L

    store = tempfile.mkdtemp(prefix="tablesense-snap-")
    first = L.dataset_snapshot(spark, sf001, "20250101_000000", store).count()
    L.dataset_snapshot(spark, sf001, "20250101_000000", store)
    L.dataset_snapshot(spark, sf001, "20250102_000000", store)
    assert spark.read.parquet(store).groupBy("snapshot_id").count().collect() and \
        {r["snapshot_id"]: r["count"] for r in spark.read.parquet(store).groupBy("snapshot_id").count().collect()} \
        == {"20250101_000000": first, "20250102_000000": first}
