"""DuckDB SQL that states what the warehouse questions return, for testing the Spark plans.

Each ``sql/<question>.sql`` file continues the common table expressions of
``sql/warehouse_layers.sql`` (typed, staged, dim, latest, fact, daily, hourly)
over views named ``trip_records``, ``trip_records_drift`` and ``taxi_zones``.
"""

from __future__ import annotations

from importlib import resources

LAYERS = "warehouse_layers"


def _sql_dir():
    return resources.files("tripmart.plans").joinpath("sql")


def available() -> list[str]:
    """Names of the questions that have reference SQL."""
    names = [p.name[:-4] for p in _sql_dir().iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if n != LAYERS)


def reference_sql(name: str) -> str:
    """The full statement for ``name``: the layer expressions followed by its query."""
    base = _sql_dir()
    layers = base.joinpath(f"{LAYERS}.sql").read_text()
    body = base.joinpath(f"{name}.sql").read_text()
    return layers.rstrip() + "\n" + body
