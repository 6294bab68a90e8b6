"""Every job that has a DuckDB statement gives the same rows as that statement."""

import pytest

from caudal import jobs
from caudal.oracles import load_oracles, run_oracle
from tests.compare import assert_same_rows

STATEMENTS = load_oracles()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(spark, data_root, name):
    for scale in ("sf0.01",):
        tables = f"{data_root}/{scale}"
        assert_same_rows(getattr(jobs, name)(spark, tables), run_oracle(STATEMENTS[name], tables))


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement_on_odd_rows(spark, data_root, name):
    tables = f"{data_root}/odd"
    assert_same_rows(getattr(jobs, name)(spark, tables), run_oracle(STATEMENTS[name], tables))
