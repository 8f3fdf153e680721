"""DuckDB statements of query results, used by the tests to check the Spark plans.

Each ``sql/<query>.sql`` file states one query's result over the tables
registered as views under their names.  Files whose name starts with ``_``
hold shared common table expressions, spliced in where a statement names
them in braces (``{readings}``, ``{changes}``, ``{rollup}``, ``{energy}``).
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def _fragments() -> dict[str, str]:
    return {p.stem[1:]: p.read_text().strip() for p in _SQL_DIR.glob("_*.sql")}


def load_sql() -> dict[str, str]:
    parts = _fragments()
    out = {}
    for p in sorted(_SQL_DIR.glob("[!_]*.sql")):
        text = p.read_text()
        for key, frag in parts.items():
            text = text.replace("{" + key + "}", frag)
        out[p.stem] = text.strip()
    return out


ORACLE_SQL: dict[str, str] = load_sql()
