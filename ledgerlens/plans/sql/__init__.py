"""Reference SQL (DuckDB dialect) stating what each query returns.

Each file is one self-contained SELECT over views named after the tables
(`ekp_postings`, `eks_postings`, `filial_map`, `purpose_rules`). They are
written in the plain join form of the report's rules, independent of the
aggregate-and-join plans the library runs, and the tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text of one query."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of all queries with reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
