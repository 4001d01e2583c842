"""Reference SQL (DuckDB dialect) stating what several jobs return, used to test them.

Each ``sql/<query>.sql`` file is one query over the input tables registered as views under their
names.  Shared pieces (``sql/_<name>.sql``) are written once and referenced as ``{{name}}``.
"""

from __future__ import annotations

import re
from importlib import resources

_PLACEHOLDER = re.compile(r"\{\{(\w+)\}\}")


def _text(name: str) -> str:
    return resources.files("strata.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8").strip()


def reference_sql(query: str) -> str:
    """The reference SQL of ``query`` with its shared pieces filled in."""
    sql = _text(query)
    while _PLACEHOLDER.search(sql):
        sql = _PLACEHOLDER.sub(lambda m: _text("_" + m.group(1)), sql)
    return sql


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    files = resources.files("strata.plans").joinpath("sql").iterdir()
    return sorted(f.name[:-4] for f in files if f.name.endswith(".sql") and not f.name.startswith("_"))
