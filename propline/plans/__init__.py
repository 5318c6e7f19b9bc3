"""The jobs.  Each job function takes ``(spark, root, ...)``: ``root`` is the
folder holding the operational tables, and keyword parameters (company,
reporting time, window) default to the values in ``propline.plans.params``.

Most jobs have a DuckDB statement of the same result beside their module
(``<job>.sql``), used by the tests as an independent oracle; see
``reference_sql``.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """Text of the DuckDB oracle statement of a job, or None when it has none."""
    f = resources.files(__package__).joinpath("sql", f"{name}.sql")
    return f.read_text() if f.is_file() else None


def reference_sql_names() -> list[str]:
    d = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in d.iterdir() if p.name.endswith(".sql"))
