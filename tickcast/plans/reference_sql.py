"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<name>.sql`` file beside the job of the same name (in ``plans/`` or
``streaming/``) computes its result with default parameters over tables
registered under their own names.  The test suite runs them as an
independent check.
"""

from __future__ import annotations

from pathlib import Path

_FOLDERS = [Path(__file__).parent, Path(__file__).parent.parent / "streaming"]


def reference_sql(name: str) -> str:
    for folder in _FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise KeyError(name)


def available() -> list[str]:
    return sorted(p.stem for folder in _FOLDERS for p in folder.glob("*.sql"))
