"""Independent SQL statements of what some jobs return, kept beside the jobs.

Each ``.sql`` file in ``sql/`` restates one job's result in plain SQL over the
input tables registered as views under their names (written for DuckDB).  The
tests run both and compare; the Spark jobs never use these statements.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL text stored as ``sql/<name>.sql``."""
    return resources.files("shoplayer.plans").joinpath("sql", f"{name}.sql").read_text()


def names() -> list[str]:
    """Names of all stored statements."""
    folder = resources.files("shoplayer.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
