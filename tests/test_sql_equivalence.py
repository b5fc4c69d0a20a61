"""Every query with a SQL statement of its result must equal that SQL run by
DuckDB over the same files: the small scale and the copy with odd rows
(nulls, repeated rows, repeated keys)."""

import os

import pytest

from oracle import assert_same, duck
from registry import SQL_CHECKED

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def connections(data_root):
    return {s: duck(os.path.join(data_root, s)) for s in SCALES
            if os.path.isdir(os.path.join(data_root, s))}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(SQL_CHECKED))
def test_matches_sql(spark, data_root, connections, name, scale):
    if scale not in connections:
        pytest.skip(f"no {scale} tables")
    job, sql = SQL_CHECKED[name]
    assert_same(job(spark, os.path.join(data_root, scale)), connections[scale], sql)
