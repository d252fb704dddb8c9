"""Reference implementations of the jobs in plain DuckDB SQL over the raw tables.

The queries are written for clarity, not for scale, and the tests compare each job with the query
of the same name. A file declares its dependencies on a line that starts with ``-- uses:``.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def build_query(name: str, *search_dirs: Path) -> str:
    """Build a self-contained query with the named SQL file and its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name in ctes:
            return
        candidates = (directory / f"{cte_name}.sql" for directory in search_dirs)
        sql = next(
            filter(Path.exists, candidates), _SQL_DIR / f"{cte_name}.sql"
        ).read_text()
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(","):
                add_cte(dependency.strip())
        ctes[cte_name] = sql

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
