"""Every query with reference SQL agrees with an independent DuckDB formulation."""

import os

import duckdb
import pytest

from hirescope.operators.reference_sql import TOLERANCE_ONLY, reference_sql_queries
from hirescope.plans import jobs

from .helpers import norm, rows_of, same_rows

NAMES = sorted(reference_sql_queries())


def _duck(folder):
    con = duckdb.connect()
    for t in ("raw_postings", "scrape_files", "takedowns"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    con = _duck(path)
    expected = [tuple(norm(x) for x in r) for r in con.execute(reference_sql_queries()[name]).fetchall()]
    columns = [c[0] for c in con.description]
    df = getattr(jobs, name)(spark, path)
    assert df.columns == columns
    rel = 1e-9 if name in TOLERANCE_ONLY else 1e-12
    assert same_rows(rows_of(df), expected, rel)
