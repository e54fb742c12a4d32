"""SQL statements that state, independently of the Spark code, what each
deterministic query returns.

They are written for DuckDB over the source tables registered as views under
their own names and serve as test oracles: the Spark query and its statement
must return the same rows. ``sql/base.sql`` holds the shared definitions
(history, cleaned entries, events, panel) and ``sql/<query>.sql`` the final
select of each query.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


@cache
def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def names() -> list[str]:
    """Queries that have a statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "base")


def statement(name: str) -> str:
    """The complete statement for query ``name``."""
    base = "\n".join(line for line in _read("base").splitlines()
                     if not line.lstrip().startswith("--"))
    body = _read(name).strip()
    if body.upper().startswith("WITH "):
        return f"WITH {base},\n{body[5:]}"
    return f"WITH {base}\n{body}"
