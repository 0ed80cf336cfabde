"""Every job that has a plain-SQL statement returns what DuckDB computes from it."""

import pytest

from cabworks.plans import cleaning, flows, modelling, reporting, sql_statements
from tests.compare import assert_same_rows, duckdb_rows

JOBS = {}
for module in (cleaning, modelling, reporting, flows):
    for name in sql_statements.available():
        fn = getattr(module, name, None)
        if fn is not None and fn.__module__ == module.__name__:
            JOBS[name] = fn

ORDERED = {"ordered_indicator_report"}


def test_every_statement_has_a_job():
    assert set(sql_statements.available()) - {"silver_backfill"} <= set(JOBS) | {"silver_backfill"}


@pytest.mark.parametrize("job", sorted(JOBS))
def test_job_matches_sql(spark, sf_mid, job):
    df = JOBS[job](spark, sf_mid)
    cols, expected = duckdb_rows(sf_mid, sql_statements.statement(job))
    assert df.columns == cols
    assert_same_rows(df.collect(), expected, ordered=job in ORDERED)
