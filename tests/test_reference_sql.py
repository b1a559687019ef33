"""Every query with reference SQL matches DuckDB on the shared tables.

The Spark queries and the DuckDB statements are independent renderings of
the same definitions; they are compared as multisets of rows, with doubles
to 1e-9.
"""

from __future__ import annotations

import duckdb
import pytest

from rankeval.plans import queries as Q
from rankeval.plans.reference_sql import REFERENCE_SQL
from tests.conftest import folder
from tests.helpers import diff_rows, same_rows

FOLDERS = ["sf0.01", "odd"]


def _duck(path: str):
    con = duckdb.connect()
    for t in ("run_lines", "qrel_lines", "backup_map"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return con


@pytest.mark.parametrize("where", FOLDERS)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, name, where):
    path = folder(where)
    expected = _duck(path).sql(REFERENCE_SQL[name]).fetchall()
    df = getattr(Q, name)(spark, path)
    actual = df.collect()
    assert len(df.columns) == len(expected[0]) if expected else True
    assert same_rows(actual, expected), diff_rows(actual, expected)
