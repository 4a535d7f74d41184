"""Audits of the log against their reference SQL, and totals that must add up."""

import pytest

from sqlcompare import same_rows
from valustream.plans import audit_jobs

CASES = [
    (audit_jobs.account_for_records, audit_jobs.ACCOUNT_SQL),
    (audit_jobs.official_trajectories, audit_jobs.OFFICIAL_SQL),
    (audit_jobs.compare_job_reruns, audit_jobs.RERUNS_SQL),
]


@pytest.mark.parametrize("tables", ["odd_dir", "small_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, tables, job, sql):
    tables = request.getfixturevalue(tables)
    same_rows(job(spark, tables), tables, sql)


def test_every_landed_row_has_one_fate(spark, odd_dir):
    rows = audit_jobs.account_for_records(spark, odd_dir).collect()
    assert all(r.n_landed == r.n_copies + r.n_undecodable + r.n_retries + r.n_replaced + r.n_current for r in rows)
    assert sum(r.n_landed for r in rows) == spark.read.parquet(f"{odd_dir}/mtm_messages.parquet").count()
