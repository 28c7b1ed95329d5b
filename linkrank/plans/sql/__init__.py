"""DuckDB SQL that states what a query returns, used to check the Spark plans.

Each ``NAME.sql`` reads the tables as views named after them and returns the
rows of the query ``NAME``.
"""

from __future__ import annotations

from importlib import resources


def load_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))
