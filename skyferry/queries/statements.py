"""Reference implementations of the queries in plain DuckDB SQL.

The statements in ``sql/`` favor clarity over scalability and share no code with the Spark jobs, so tests
can compare the results of the two. A statement may select from other statements by file name if it
declares them as dependencies in a comment starting with ``-- uses:``.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def has_statement(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement over the archive tables, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.*)$", sql, flags=re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte} AS (\n{sql})" for cte, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
