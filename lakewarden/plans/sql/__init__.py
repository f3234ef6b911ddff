"""Independent DuckDB SQL implementations of the jobs, used as a reference in tests.

Each file is named after its job. A ``-- uses: a, b`` line declares dependencies on files in
``shared``, which are included as common table expressions (CTEs) with those names.
"""

import re
from pathlib import Path

SHARED_SQL_DIR = Path(__file__).parent / "shared"
_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def load_equivalent_sql(root: Path) -> dict[str, str]:
    """Load each job's SQL file under ``root`` as a self-contained statement, keyed by job name."""
    files = sorted(
        path for path in root.rglob("*.sql") if path.parent.name != SHARED_SQL_DIR.name
    )
    return {path.stem: prepend_shared_sql(path.read_text()) for path in files}


def prepend_shared_sql(query: str) -> str:
    """Prepend the shared CTEs that a query depends on."""
    ctes = _resolve_shared_sql(query)
    ctes_sql = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {ctes_sql}\nSELECT * FROM (\n{query})" if ctes else query


def _resolve_shared_sql(query: str) -> dict[str, str]:
    """Recursively resolve a query's shared CTEs and return them in dependency order."""
    ctes: dict[str, str] = {}
    for name in (
        name for line in _USES_PATTERN.findall(query) for name in line.split(", ")
    ):
        sql = (SHARED_SQL_DIR / f"{name}.sql").read_text()
        ctes |= _resolve_shared_sql(sql) | {name: sql}
    return ctes
