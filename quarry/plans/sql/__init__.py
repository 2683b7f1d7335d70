"""DuckDB reference SQL for the jobs whose result SQL can state.

Each ``<query>.sql`` holds the statement for one job over the raw tables
(registered as views under their table names). A file whose first line is
``-- with: <fragment>`` continues the common table expressions of
``_<fragment>.sql``; its body starts either with more CTEs or with SELECT.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))


def reference_sql(name: str) -> str:
    text = (_HERE / f"{name}.sql").read_text()
    first, _, rest = text.partition("\n")
    if not first.startswith("-- with:"):
        return text
    fragment = (_HERE / f"_{first.split(':', 1)[1].strip()}.sql").read_text().strip()
    body = rest.strip()
    joiner = "\n" if body.upper().startswith("SELECT") else ",\n"
    return f"WITH {fragment}{joiner}{body}"
