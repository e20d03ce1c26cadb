"""Independent SQL statements of what many jobs return, used to test them.

Each ``<job name>.sql`` file in this folder is written for DuckDB over views named
like the input tables (``yellow``, ``green``, ``yellow_tripdata``, ``green_tripdata``,
``check_rules``).  A file may use another file's statement as a derived table by
writing ``{{other_name}}``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_FOLDER = Path(__file__).parent
_REF = re.compile(r"\{\{(\w+)\}\}")


@cache
def statement(name: str) -> str:
    """The SQL of ``name`` with every ``{{other}}`` replaced by ``(<other's SQL>)``."""
    text = (_FOLDER / f"{name}.sql").read_text()
    return _REF.sub(lambda m: "(" + statement(m.group(1)) + ")", text).strip().rstrip(";")


def oracle_queries() -> dict[str, str]:
    """Every statement in the folder, by job name."""
    return {p.stem: statement(p.stem) for p in sorted(_FOLDER.glob("*.sql")) if not p.stem.startswith("_")}
