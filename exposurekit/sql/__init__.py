"""Reference SQL (DuckDB dialect) stating what each query returns, used to test the Spark plans.

Each ``<name>.sql`` file is a standalone query over the source tables
registered as views under their own names.  A file may pull in another with a
line ``-- include <name> AS <alias>``, which becomes a CTE.
"""

from __future__ import annotations

import re
from pathlib import Path

_DIR = Path(__file__).parent
_INCLUDE = re.compile(r"^--\s*include\s+(\w+)\s+AS\s+(\w+)\s*$", re.MULTILINE)


def load_sql(name: str) -> str:
    """The named reference query, with its includes expanded into a WITH clause."""
    text = (_DIR / f"{name}.sql").read_text()
    includes = _INCLUDE.findall(text)
    lines = _INCLUDE.sub("", text).strip().splitlines()
    body = "\n".join(line for line in lines if not line.lstrip().startswith("--")).strip()
    if not includes:
        return body
    ctes = ",\n".join(f"{alias} AS (\n{load_sql(inc)}\n)" for inc, alias in includes)
    if body.upper().startswith("WITH "):
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def reference_sql() -> dict[str, str]:
    """Every reference query by name (files whose name starts with '_' are building blocks)."""
    return {p.stem: load_sql(p.stem) for p in sorted(_DIR.glob("*.sql")) if not p.stem.startswith("_")}
