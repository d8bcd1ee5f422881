"""SQL statements, for DuckDB, that state what each job returns.

Each ``<job>.sql`` file holds the final SELECT of one job over the landed
tables (registered as views named ``product_feed``, ``cart_feed``,
``user_feed``, ``user_manifests`` and ``ingestion_log``). The raw tables and
models it refers to are shared common table expressions in ``_raw_tables.sql``
and ``_models.sql``. The tests run these statements next to the Spark jobs and
compare the results.
"""

from __future__ import annotations

from importlib import resources

_SHARED = ("_raw_tables.sql", "_models.sql")


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text(encoding="utf-8")


def names() -> list[str]:
    """Jobs that have a SQL statement."""
    files = resources.files(__package__).iterdir()
    return sorted(f.name[:-4] for f in files if f.name.endswith(".sql") and not f.name.startswith("_"))


def with_shared(select: str) -> str:
    """A complete statement: the shared expressions, then ``select``."""
    shared = ",\n".join(_read(f).strip() for f in _SHARED)
    return f"WITH {shared}\n{select.strip()}\n"


def statement(name: str) -> str:
    """The complete statement for job ``name``."""
    return with_shared(_read(name + ".sql"))
