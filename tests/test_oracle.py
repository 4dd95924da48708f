"""Jobs whose result plain SQL can state, compared with DuckDB."""

from __future__ import annotations

import pytest

from chainsift.queries.sql import oracle_queries
from tests.helpers import duck_rows, job, rows_of

NAMES = sorted(oracle_queries())


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    sql = oracle_queries()[name]
    cols, expected = duck_rows(folder, sql)
    df = job(name)(spark, folder)
    assert df.columns == cols
    assert rows_of(df.collect()) == rows_of(expected)
