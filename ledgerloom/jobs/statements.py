"""Loader of the DuckDB SQL files that state, independently of Spark, what some jobs
return.  Each ``<job>.sql`` file lies in the ``sql`` folder beside this module; ``{WS}`` in a file stands for
the white-space character set that ``trim`` removes."""

from __future__ import annotations

from pathlib import Path

from ledgerloom.functions.text import WHITESPACE

HERE = Path(__file__).parent / "sql"


def whitespace_sql() -> str:
    return "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"


def sql_text(name: str) -> str:
    """The SQL of ``name`` with the white-space set filled in."""
    return (HERE / f"{name}.sql").read_text().replace("{WS}", whitespace_sql())


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))


def all_statements() -> dict[str, str]:
    return {name: sql_text(name) for name in available()}
