"""Reference DuckDB SQL that defines the expected results of the built-in queries."""

import re
from pathlib import Path

_SQL_FOLDER = Path(__file__).parent / "sql"


def read_statements(sql_dir: Path = _SQL_FOLDER) -> dict[str, str]:
    """Return the expanded statement from each `.sql` file in a directory, keyed by file stem."""
    return {
        path.stem: expand_subqueries(path.read_text("utf-8"))
        for path in sorted(sql_dir.glob("*.sql"))
    }


def expand_subqueries(statement: str) -> str:
    """Replace each `{{NAME}}` with the subquery in `sql/shared/NAME.sql`."""

    def load_subquery(placeholder: re.Match[str]) -> str:
        sql = (_SQL_FOLDER / "shared" / f"{placeholder[1]}.sql").read_text("utf-8")
        return f"(\n{expand_subqueries(sql)})"

    return re.sub(r"\{\{(\w+)\}\}", load_subquery, statement)
