"""Load the reference SQL statements (DuckDB dialect) that are stored next to the jobs and specify their output."""

from importlib.resources import files
from string import Template


def load_statement(name: str) -> str:
    """Load a statement such as ``climate/heat_waves`` with its subqueries expanded."""
    return expand_subqueries(
        files("tilth").joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_subqueries(statement: str) -> str:
    """Replace placeholders such as ``$readings`` and ``$days`` with the shared subqueries in ``operators``."""
    template = Template(statement)
    subqueries = {
        name: load_statement(f"operators/{name}") for name in template.get_identifiers()
    }
    return template.substitute(
        {name: f"({subquery})" for name, subquery in subqueries.items()}
    )
