"""Reference queries in DuckDB SQL that define the expected job output for tests.

Each query is named after its job and stored in a ``sql`` folder next to the job's code. Files under
``plans/sql`` are shared CTEs, such as the parsed raw tables, that the queries reference like views.
"""

import re
from pathlib import Path

_PLANS_DIR = Path(__file__).parent / "plans"


def list_statement_names() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    return sorted(path.stem for path in _PLANS_DIR.glob("*/sql/*.sql"))


def load_statement(job_name: str) -> str:
    """Load a job's reference query, ready to run on the input tables. It omits surrogate keys."""
    (path,) = _PLANS_DIR.glob(f"*/sql/{job_name}.sql")
    return prepend_ctes(path.read_text(encoding="utf-8"))


def prepend_ctes(query: str) -> str:
    """Prepend the shared CTEs that ``query`` references, in dependency order."""
    cte_paths = {path.stem: path for path in (_PLANS_DIR / "sql").glob("*.sql")}
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if name in cte_paths and name not in ctes:
                definition = cte_paths[name].read_text(encoding="utf-8")
                collect_ctes(definition)
                ctes[name] = f"{name} AS (\n{definition})"

    collect_ctes(query)
    if not ctes:
        return query
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{query})"
