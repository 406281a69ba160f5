"""The Spark queries agree with independently written DuckDB SQL on the shared tables."""

import pytest

from tidemark import jobs
from tidemark.plans.warehouse_sql import REFERENCE_SQL
from tidemark.testing import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, data_dir, name):
    root = str(data_dir / "sf0.01")
    got = [tuple(r) for r in getattr(jobs, name)(spark, root).collect()]
    assert_same_rows(got, duckdb_rows(REFERENCE_SQL[name], root))
