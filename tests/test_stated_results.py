"""Test each job that has a reference SQL query against that query, using the sample, cramped and empty datasets."""

import re
from collections import Counter

import pytest

from ambula.jobs import JOBS
from tests.support.tables import SQL_FILES, query_duckdb, collect_tuples


@pytest.mark.background
@pytest.mark.parametrize("job", SQL_FILES)
@pytest.mark.parametrize("tables", ["sample", "cramped", "empty"])
def test_job_matches_reference_query(spark, folders, tables, job):
    sql = SQL_FILES[job].read_text(encoding="utf-8")
    expected_columns, expected_rows = query_duckdb(folders[tables], sql)

    result_df = JOBS[job](spark.newSession(), folders[tables])
    columns = result_df.columns
    rows = collect_tuples(result_df)

    assert columns == expected_columns
    assert Counter(rows) == Counter(expected_rows)
    if re.search("^ORDER BY", sql, re.MULTILINE):
        assert rows == expected_rows
    if tables == "sample":
        assert rows
