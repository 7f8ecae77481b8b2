"""Every job with a stored SQL statement returns the same rows as DuckDB running it."""

import pytest

from loanfeed import expected_sql, jobs
from tests.compare import diff
from tests.conftest import data_dir

NAMES = expected_sql.names()


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, name, dataset):
    root = data_dir(dataset)
    problem = diff(getattr(jobs, name)(spark, root), root, expected_sql.load(name))
    assert problem is None, problem


def test_every_sql_has_a_job():
    assert all(hasattr(jobs, n) for n in NAMES)
