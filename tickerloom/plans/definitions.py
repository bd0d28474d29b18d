"""Reference SQL queries for validating plan results on another engine.

Each ``sql/<name>.sql`` file targets DuckDB, with the input tables registered as views. The queries
favor clarity over scalability. ``$today`` and ``$earlier_load`` expand to the plans' default
dates, and any other ``$name`` placeholder expands to that file's SQL as a subquery.
"""

from importlib import resources
from string import Template

from tickerloom.plans.context import AS_OF, EARLIER_LOAD

_SQL_DIR = resources.files(__package__) / "sql"
_DATE_LITERALS = {
    "today": f"DATE '{AS_OF}'",
    "earlier_load": f"TIMESTAMP '{EARLIER_LOAD}'",
}


def load_definition_sql(name: str) -> str:
    """Load the named SQL query and recursively expand its placeholders."""
    template = Template((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))
    dependencies = set(template.get_identifiers()) - _DATE_LITERALS.keys()
    return template.substitute(
        _DATE_LITERALS
        | {dep: f"(\n{load_definition_sql(dep)})" for dep in dependencies}
    )
