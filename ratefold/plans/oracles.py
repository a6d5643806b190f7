"""DuckDB SQL stating what each query returns, for testing the Spark jobs.

Each query with a plain SQL statement keeps it in ``sql/<query>.sql`` beside
this module; the statements read the source tables as views under their own
names. ``{name}`` in a statement stands for another one, or for one of those in
``sql/shared`` that only serve others.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def sql_for(name: str) -> str:
    path = SQL_DIR / f"{name}.sql"
    text = (path if path.exists() else SQL_DIR / "shared" / path.name).read_text(encoding="utf-8")
    return re.sub(r"\{([a-z_]+)\}", lambda other: f"(\n{sql_for(other[1])}\n)", text)


def all_sql() -> dict[str, str]:
    return {p.stem: sql_for(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))}
