"""Reference SQL that defines the expected results of the analyses.

Each definition is in the ``sql`` directory next to its analysis and runs on DuckDB over views named after
the input tables. The queries are brute force for readability, and the tests compare the Spark code against them.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.*)\n", re.MULTILINE)


def definition(name: str) -> str:
    """Build the full statement for ``<name>.sql``, prepending the dependencies in its ``uses`` line as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        (path,) = Path(__file__).parent.glob(f"*/sql/{cte_name}.sql")
        sql = path.read_text(encoding="utf-8")
        for dependency in re.findall(r"\w+", " ".join(_USES_PATTERN.findall(sql))):
            add_cte(dependency)
        ctes.setdefault(cte_name, _USES_PATTERN.sub("", sql))

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
