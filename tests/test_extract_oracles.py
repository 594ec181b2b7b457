"""Crawl extraction matches independently written DuckDB SQL."""

import pytest

from cadence import jobs
from cadence.plans import extract
from tests.oracle import assert_matches, duck

CASES = [(getattr(jobs, name), sql) for name, sql in extract.EXTRACT_SQL.items()]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_matches(job(spark, base), duck(base), sql)
