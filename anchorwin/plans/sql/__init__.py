"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each file computes one job's result directly from the raw tables,
registered as views under their table names. The test suite runs them in
DuckDB and compares with the Spark jobs. A file may use the result of
another as a subquery by writing ``/*include:<name>*/``.
"""

from __future__ import annotations

import re
from importlib import resources

INCLUDE = re.compile(r"/\*include:(\w+)\*/")


def load(name: str) -> str:
    """Text of ``<name>.sql``, with included files spliced in as subqueries."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return INCLUDE.sub(lambda m: "(\n" + load(m.group(1)) + "\n)", text)


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
