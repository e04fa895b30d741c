"""Histories of records, the patient register and contradicting visits."""

import datetime as dt
import tempfile

import pytest
from compare import compare

from tablesense.operators import history as H
from tablesense.plans import screening_jobs
from tablesense.plans import screening_sql as SQL
from tablesense.sources.tables import SCREENING_COLUMNS, read_table


@pytest.mark.parametrize("job, sql", [("patient_register", SQL.PATIENT_REGISTER_SQL),
                                      ("visit_inconsistencies", SQL.VISIT_INCONSISTENCIES_SQL)])
def test_patient_jobs_equal_their_sql(spark, sf001, odd_dir, job, sql):
    for base in (sf001, odd_dir):
        same, why = compare(getattr(screening_jobs, job)(spark, base), sql, base)
        assert same, (base, why)


def as_set(df):
    return sorted(map(repr, df.select(*SCREENING_COLUMNS).collect()))


def test_later_upload_of_the_same_time_replaces_a_version(spark):
    day = [dt.datetime(2025, 1, d) for d in (1, 2, 3)]
    row = lambda time, note, line: {c: None for c in SCREENING_COLUMNS} | {
        "record_id": 1, "ingest_ts": time, "clinic_note": note, "line_id": line}
    schema = ", ".join(f"{c} {'bigint' if c in ('record_id', 'line_id') else 'timestamp_ntz' if c == 'ingest_ts' else 'string'}"
                       for c in [*SCREENING_COLUMNS, "line_id"])
    table = lambda *rows: spark.createDataFrame([tuple(r[c] for c in [*SCREENING_COLUMNS, "line_id"]) for r in rows], schema)
    kept = H.versions(table(row(day[0], "a", None), row(day[0], "a", None)), table(row(day[2], "c", 4)))
    arrived = H.versions(table(row(day[0], "a", None)), table(row(day[1], "b", 2), row(day[2], "d", 9), row(day[2], "c", 4)))
    new = H.unseen(arrived, kept)
    assert {r.clinic_note for r in new.collect()} == {"b", "d"}
    got = [(r.version, r.clinic_note, r.valid_to) for r in H.history(kept.unionByName(new)).orderBy("version").collect()]
    assert got == [(1, "a", day[1]), (2, "b", day[2]), (3, "d", None)]
