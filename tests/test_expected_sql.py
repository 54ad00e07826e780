"""Every job with expected SQL returns exactly the rows the SQL states."""

import pytest

from credence.plans import follow_up, jobs
from credence.plans.expected_sql import available, expected_sql
from tests.compare import assert_same, data_dir, duck

TABLE_SETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("tables", TABLE_SETS)
@pytest.mark.parametrize("job", available())
def test_job_matches_expected_sql(spark, job, tables):
    folder = data_dir(tables)
    run = getattr(jobs, job, None) or getattr(follow_up, job)
    assert_same(run(spark, folder), duck(folder), expected_sql(job))
