"""Plain-SQL statements of what the jobs return, for checking them with a second engine.

Each ``sql/<job>.sql`` states one job's result over the input tables
registered as views under their own names (``trip_records``,
``payment_codes``, ...). A first line ``-- with: silver, bronze_silver``
puts the shared definitions of ``sql/_silver.sql`` and
``sql/_bronze_silver.sql`` in front as common table expressions.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _fragment(name: str) -> str:
    text = (SQL_DIR / f"_{name}.sql").read_text()
    return "\n".join(line for line in text.splitlines() if not line.startswith("--")).strip()


def statement(job: str) -> str:
    """The SQL of one job, shared definitions included."""
    text = (SQL_DIR / f"{job}.sql").read_text()
    first, _, rest = text.partition("\n")
    if not first.startswith("-- with:"):
        return text.strip()
    ctes = [_fragment(n.strip()) for n in first[len("-- with:"):].split(",")]
    body = rest.strip()
    joiner = "\n" if body.upper().startswith(("SELECT", "(SELECT")) else ",\n"
    return "WITH " + ",\n".join(ctes) + joiner + body


def available() -> list[str]:
    """Jobs that have a SQL statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
