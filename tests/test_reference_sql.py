"""Every question that has reference SQL returns what DuckDB returns over the same tables."""

import pytest

from tests.compare import duckdb_rows, rows_match
from tests.conftest import sf_dir
from tripmart.plans import queries
from tripmart.plans.reference_sql import available, reference_sql

# Questions that round to cents: halves may land on either neighbour.
ROUNDED = {"dashboard_kpis", "top_zones_by_trips", "airport_pct_by_hour", "top_pickup_boroughs"}


@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, name):
    folder = sf_dir("sf0.01")
    df = getattr(queries, name)(spark, folder)
    cols, expected = duckdb_rows(folder, reference_sql(name))
    assert df.columns == cols, f"{df.columns} != {cols}"
    ok, why = rows_match(df.collect(), expected, 0.0100001 if name in ROUNDED else None)
    assert ok, why
