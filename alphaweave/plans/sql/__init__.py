"""Reference SQL of the queries, one file per query, for DuckDB over the same tables."""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"@@(\w+)@@")


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def expand(text: str, read=_read) -> str:
    """Replace every ``@@fragment@@`` by the shared CTE file of that name."""
    while _INCLUDE.search(text):
        text = _INCLUDE.sub(lambda m: read(m.group(1)).strip(), text)
    return text


def reference_sql(name: str) -> str:
    """SQL text of ``name``, fragments included."""
    return expand(_read(name))


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))
