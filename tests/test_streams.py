"""Streaming jobs give the batch result, and a rerun on the same state changes nothing."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from compare import rows_equal
from tablesense.sources.tables import current_screenings, read_table
from tablesense.streaming.site_kpis import site_day_kpis, stream_site_daily_kpis


def _small(sf001):
    return os.path.join(os.path.dirname(sf001), "sf0.001")


@pytest.mark.parametrize("which", ["small", "odd"])
def test_stream_site_kpis_over_several_batches_with_corrections(spark, sf001, odd_dir, which):
    """Screening rows spread over three files in arrival order; later files hold corrections."""
    base = _small(sf001) if which == "small" else odd_dir
    table = read_table(spark, base, "screenings").orderBy("ingest_ts", "record_id").toArrow()
    src = tempfile.mkdtemp(prefix="tablesense-src-")
    n = table.num_rows
    for k in range(3):
        part = table.slice(k * n // 3, (k + 1) * n // 3 - k * n // 3)
        pq.write_table(part, os.path.join(src, f"scr_part{k}.parquet"), coerce_timestamps="us")
    state = tempfile.mkdtemp(prefix="tablesense-stream-")
    sites = read_table(spark, base, "sites")
    streamed = stream_site_daily_kpis(spark, src, sites, state, file_pattern="scr_part*.parquet", files_per_batch=1)
    batch = site_day_kpis(current_screenings(read_table(spark, base, "screenings")), sites)
    cols = batch.columns
    ok, why = rows_equal(streamed.select(*cols).collect(), [tuple(r) for r in batch.collect()], cols)
    assert ok, why
