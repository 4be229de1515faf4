"""Queries with reference SQL give the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from cifload.plans import control, timings
from cifload.streaming import timing_stream
from conftest import data_dir, same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(control.stage_loaded, control.STAGED_LOADS_SQL),
                                     (control.upsert_register, control.MERGED_REGISTER_SQL)],
                         ids=["stage_loaded", "upsert_register"])
def test_run_time_jobs_match_reference_sql(spark, folder, job, sql):
    import datetime as dt
    d = data_dir(folder)
    t = dt.datetime(2027, 1, 5, 6, 7, 8)
    same_rows(job(spark, d, run_ts=t), sql.format(run_ts="2027-01-05 06:07:08"), d)
