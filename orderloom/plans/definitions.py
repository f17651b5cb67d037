"""Load the reference SQL definitions stored alongside the preconfigured runs."""

import re
from pathlib import Path

_DEFINITIONS_DIR = Path(__file__).parent
_SHARED_CLAUSES_DIR = _DEFINITIONS_DIR / "clauses"


def list_defined_results() -> list[str]:
    """Return the sorted names of all results that have a SQL definition."""
    return sorted(
        path.stem
        for path in _DEFINITIONS_DIR.glob("*/*.sql")
        if path.parent != _SHARED_CLAUSES_DIR
    )


def load_definition(name: str) -> str:
    """Load the DuckDB statement that defines the result `name`. It queries views named after the tables."""
    (path,) = _DEFINITIONS_DIR.glob(f"*/{name}.sql")
    return expand_clauses(path.read_text(encoding="utf-8"))


def expand_clauses(sql: str) -> str:
    """Replace each `${name}` placeholder with the matching shared clause from the `clauses` directory."""
    return re.sub(r"\$\{(\w+)\}", lambda match: load_definition(match[1]).strip(), sql)
