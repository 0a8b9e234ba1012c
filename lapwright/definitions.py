"""Reference SQL definitions of the queries, used as documentation and to validate the Spark jobs.

Each package stores them in its ``sql`` folder, one DuckDB statement per file, named after what it computes. A
definition may select from other definitions by name. They are written for readability and don't scale.
"""

import re
from pathlib import Path

LIBRARY = Path(__file__).parent

_SOURCE_TABLE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


class Definitions:
    """Registry of the SQL definitions found in the library and under any additional folders."""

    def __init__(self, *folders: Path):
        self._files = {
            path.stem: path
            for folder in (LIBRARY, *folders)
            for path in folder.glob("**/sql/*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._files

    def steps(self, name: str) -> dict[str, str]:
        """Return the SQL for a definition and its transitive dependencies, in topological order."""
        sql = self._files[name].read_text(encoding="utf-8").strip()
        dependencies: dict[str, str] = {}
        for source in dict.fromkeys(_SOURCE_TABLE_PATTERN.findall(sql)):
            if source in self:
                dependencies |= self.steps(source)
        return dependencies | {name: sql}

    def statement(self, name: str) -> str:
        """Return a definition as one statement that reads only the input tables, with its dependencies as CTEs."""
        ctes = ",\n".join(
            f"{cte_name} AS MATERIALIZED (\n{sql}\n)"
            for cte_name, sql in self.steps(name).items()
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"
