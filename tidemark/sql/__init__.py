"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<name>.sql`` file computes the result of the job of the same name over the
input tables registered as views under their table names.  A line
``-- include: <fragment>`` is replaced by ``fragments/<fragment>.sql``, which holds
common table expressions shared by several queries (the customer cleaning chain).
The test suite runs the SQL with DuckDB and compares the rows with the Spark job.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def _expand(text: str) -> str:
    return re.sub(r"--\s*include:\s*(\w+)",
                  lambda m: (_HERE / "fragments" / f"{m.group(1)}.sql").read_text(), text)


def oracle_queries() -> dict[str, str]:
    """Job name -> SQL text for every ``.sql`` file in this folder."""
    return {p.stem: _expand(p.read_text()) for p in sorted(_HERE.glob("*.sql"))}
