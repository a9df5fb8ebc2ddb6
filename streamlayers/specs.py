"""Specifications of each job's output, written in plain DuckDB SQL over the input tables.

A job's spec is stored in the ``sql`` folder next to its module. Specs favor readability over
scalability, and the tests validate each job against its spec. Shared CTEs, such as
``valid_records`` and ``first_inserts``, are defined in ``operators/sql``.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SQL_DEFINITIONS_DIR = Path(__file__).parent / "operators" / "sql"


def _get_statement_path(job: Callable, name: str | None = None) -> Path:
    return Path(inspect.getfile(job)).parent / "sql" / f"{name or job.__name__}.sql"


def _resolve_sql_dependencies(statement: str) -> dict[str, str]:
    """Return the CTE definitions that a statement transitively references, in dependency order."""
    ctes = {}
    for file in sorted(_SQL_DEFINITIONS_DIR.glob("*.sql")):
        if re.search(rf"\b(FROM|JOIN) {file.stem}\b", statement):
            definition = file.read_text()
            ctes |= _resolve_sql_dependencies(definition) | {file.stem: definition}
    return ctes


def has_spec(job: Callable) -> bool:
    """Return whether the job has a SQL spec. SQL cannot express estimates or trained models."""
    return _get_statement_path(job).exists()


def build_spec_sql(job: Callable, name: str | None = None) -> str:
    """Build a self-contained query for a job's expected output with default parameters.

    ``name`` selects another statement in the job's ``sql`` folder, such as the ground truth for an
    estimate.
    """
    statement = _get_statement_path(job, name).read_text()
    ctes = ",\n".join(
        f"{cte} AS (\n{body})"
        for cte, body in _resolve_sql_dependencies(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement
