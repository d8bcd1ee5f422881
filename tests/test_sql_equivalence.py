"""Every job agrees with its DuckDB statement on the landed tables."""

import pytest

from compare import compare, duckdb_connection
from conftest import folder
from retail_marts import jobs
from retail_marts.plans import sql


@pytest.fixture(scope="module")
def connections():
    return {}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sql.names())
def test_job_matches_sql(spark, connections, name, scale):
    if scale not in connections:
        connections[scale] = duckdb_connection(folder(scale))
    df = getattr(jobs, name)(spark, folder(scale))
    assert compare(df, connections[scale], sql.statement(name)) == []
