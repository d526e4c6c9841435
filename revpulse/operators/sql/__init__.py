"""Reference SQL (DuckDB dialect) stating what each report returns.

Each ``<name>.sql`` computes the report of the same name directly from the raw tables,
which are expected as views named after them. The SQL follows the report definitions
literally - for example a dense month grid and range joins where the Spark operators
use change points - so comparing the two checks the Spark design against a plain
statement of the rules. A first line ``-- uses: a, b`` pulls in other reports as
common table expressions; ``@AS_OF`` stands for the run date.
"""

from __future__ import annotations

import datetime as _dt
from pathlib import Path

_HERE = Path(__file__).parent


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def _text(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- uses:"):
        return [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    return []


def _ordered(name: str, seen: list[str]) -> None:
    for dep in _uses(_text(name)):
        if dep not in seen:
            _ordered(dep, seen)
    if name not in seen:
        seen.append(name)


def reference_sql(name: str, as_of: _dt.date | str) -> str:
    """The complete statement for ``name`` with its dependencies inlined as CTEs."""
    order: list[str] = []
    _ordered(name, order)
    literal = f"DATE '{_dt.date.fromisoformat(str(as_of)).isoformat()}'"
    parts = [f"{dep} AS (\n{_text(dep).strip().rstrip(';')}\n)" for dep in order]
    sql = "WITH " + ",\n".join(parts) + f"\nSELECT * FROM {name}"
    return sql.replace("@AS_OF", literal)
