"""Independent SQL statements (DuckDB dialect) that state what some jobs return.

Each file is named for the job it checks and reads the job's input tables as
views of the same names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def statement(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
