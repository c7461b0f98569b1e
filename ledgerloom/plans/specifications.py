"""Reference implementations of the named queries in DuckDB SQL, used as an independent check.

`sql/<name>.sql` favours clarity over performance. It may use the macros in `sql/_macros.sql` and
the views in `sql/_views.sql`, and all three files run unmodified in a DuckDB session that has the
tables. `load_query_sql` combines them into one self-contained query.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL file."""
    names = (path.name.removesuffix(".sql") for path in _SQL_DIR.iterdir())
    return sorted(name for name in names if not name.startswith("_"))


def load_query_sql(name: str) -> str:
    """Return the named query's reference SQL as a single self-contained statement."""
    return inline_views_and_macros(_read(name))


def inline_views_and_macros(sql: str) -> str:
    """Inline the views that a query references as CTEs and expand its macros."""
    query, ctes = f"SELECT * FROM (\n{sql})", []
    for view, body in reversed(
        re.findall(r"(?ms)^CREATE VIEW (\w+) AS\s(.*?);$", _read("_views"))
    ):
        if re.search(
            rf"\b(FROM |JOIN |typed_rows\(){view}\b", " ".join([query, *ctes])
        ):
            ctes.insert(0, f"{view} AS MATERIALIZED ({body})")
    if ctes:
        query = "WITH " + ",\n".join(ctes) + "\n" + query
    macros = re.findall(
        r"(?ms)^CREATE MACRO (\w+)\(x\) AS(?: TABLE)?\s(.*?);$", _read("_macros")
    )
    for macro, body in reversed(macros):
        template = re.sub(
            r"query_table\(x\)|(?<!\\)\bx\b", r"\\1", body.replace("\\", r"\\")
        )
        query = re.sub(rf"\b{macro}\(([\w.]+)\)", f"({template})", query)
    return query


def _read(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
