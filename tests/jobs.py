"""Finding each job function and its reference SQL by name."""

from __future__ import annotations

from pathlib import Path

from areastat.plans import (areas
                            )
SQL_DIR = Path(areas.__file__).resolve().parent


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
