"""Reference SQL definitions of the jobs, for validating their results on another engine.

The queries are DuckDB SQL over views named after the raw tables. They implement each rule as
directly as possible and are not designed to scale.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_VIEWS_PATH = Path(__file__).parent / "plans" / "inputs.sql"


def has_sql_definition(job: Callable) -> bool:
    """Return whether the job has a SQL definition. Estimates and trained models have none."""
    return _get_sql_path(job).exists()


def load_sql_definition(job: Callable) -> str:
    """Load `<job name>.sql` from the job's source directory and prepend the shared views."""
    return with_shared_views(_get_sql_path(job).read_text(encoding="utf-8"))


def with_shared_views(query: str) -> str:
    """Prepend the view definitions in `plans/inputs.sql` to a query."""
    return (
        f"{_SHARED_VIEWS_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{query}\n)"
    )


def _get_sql_path(job: Callable) -> Path:
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
