"""Reference SQL definitions of the job and report results.

Each query is stored in a ``sql`` directory next to the code it describes. The queries target
DuckDB, read from views named after the input tables, and favour clarity over scalability. Tests
compare the Spark results against them. ``${name}`` inlines another definition as a subquery.
"""

from importlib.resources import files
from string import Template

_PACKAGES = ("plans", "jobs", "reports", "models", "streaming")


def load_sql_definition(name: str) -> str:
    """Return the SQL query for ``name`` with all placeholders recursively expanded."""
    for package in _PACKAGES:
        sql_file = files(f"trueup.{package}") / "sql" / f"{name}.sql"
        if sql_file.is_file():
            template = Template(sql_file.read_text(encoding="utf-8"))
            subqueries = {
                ref: f"(\n{load_sql_definition(ref)})"
                for ref in template.get_identifiers()
            }
            return template.substitute(subqueries)
    raise KeyError(f"no SQL definition of {name}")
