"""Reference SQL (DuckDB dialect) stating what some jobs return, for tests.

Each ``<name>.sql`` beside this module computes the result of the job ``name`` from
the stored tables registered as views under their table names. Shared common table
expressions live in ``_<fragment>.sql`` files and are pulled in with a
``/*include:<fragment>*/`` marker.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent
_INCLUDE = re.compile(r"/\*include:(\w+)\*/")


def _fragment(name: str, folder: Path) -> str:
    local = folder / f"_{name}.sql"
    return (local if local.exists() else HERE / f"_{name}.sql").read_text().strip()


def reference_sql(name: str, folder: Path = HERE) -> str:
    """The SQL of ``<folder>/<name>.sql`` with its fragments included."""
    text = (folder / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: _fragment(m.group(1), folder), text)


def available(folder: Path = HERE) -> list[str]:
    return sorted(p.stem for p in folder.glob("*.sql") if not p.stem.startswith("_"))
