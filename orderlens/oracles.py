"""Independent DuckDB SQL for analyses whose result SQL can state exactly.

Each query reads the seven tables as views under their own names. Rounding of ratios uses
integer arithmetic (round half away from zero of n / d in hundredths is
``sign(n) * ((200 * |n| + d) // (2 * d))`` for d > 0), because DuckDB divides decimals
as doubles. The SQL lives beside the analyses in ``orderlens/plans/sql``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"


def _load() -> dict[str, str]:
    if not SQL_DIR.is_dir():
        return {}
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


ORACLE_SQL: dict[str, str] = _load()
