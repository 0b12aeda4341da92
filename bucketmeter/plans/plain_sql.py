"""Reference implementations of the jobs with their default options, in plain DuckDB SQL.

The queries use deliberately naive joins and share no logic with the Spark code. They serve as a
readable specification of each result, and the tests compare job output against them.
"""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"

_INCLUDE = re.compile(r"^-- include (shared_\w+)\n", re.MULTILINE)


def load_statements(sql_dir: Path = SQL_FOLDER) -> dict[str, str]:
    """Load each ``<job>.sql`` in ``sql_dir`` with its shared SQL expanded, keyed by job name."""
    files = sorted(
        path for path in sql_dir.glob("*.sql") if not path.name.startswith("shared_")
    )
    return {path.stem: expand_shared_sql(path.read_text()) for path in files}


def expand_shared_sql(statement: str) -> str:
    """Prepend the shared definitions to a statement and expand its ``-- include`` directives."""
    wrapped_sql = f"-- include shared_definitions\nSELECT * FROM (\n{statement})"
    return _INCLUDE.sub(
        lambda match: (SQL_FOLDER / f"{match[1]}.sql").read_text(), wrapped_sql
    )
