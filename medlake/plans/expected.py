"""Expected results of the reports, stated as SQL over the Bronze tables.

Each `sql/<name>.sql` file states what one query returns, in DuckDB's SQL,
over views named after the tables (`bronze_inpatient`, ...). Files may build
on shared Silver and Gold definitions: a header line `-- uses: a, b` names
other files, which are placed before the statement as common table
expressions. The tests run these statements and compare them with the Spark
plans row for row.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_USES = re.compile(r"^--\s*uses:\s*(.+)$", re.MULTILINE)


@cache
def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _deps(name: str) -> list[str]:
    out: list[str] = []
    for m in _USES.finditer(_text(name)):
        out += [d.strip() for d in m.group(1).split(",") if d.strip()]
    return out


def _order(name: str, seen: list[str]) -> None:
    for d in _deps(name):
        if d not in seen:
            _order(d, seen)
            seen.append(d)


def _body(name: str) -> str:
    lines = [ln for ln in _text(name).splitlines() if not ln.startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def expected_sql(name: str) -> str:
    """The full statement for `name`, with its dependencies as CTEs."""
    deps: list[str] = []
    _order(name, deps)
    if not deps:
        return _body(name)
    ctes = ",\n".join(f"{d} AS (\n{_body(d)}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{_body(name)}\n) AS result"


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
