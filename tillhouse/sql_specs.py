"""Reference SQL (DuckDB dialect) that specifies the expected result of each query.

Each statement is stored in the `sql` folder of its query's package, and the tests check every query
against its statement. A `$name` placeholder expands to the statement of that name, as a subquery.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_sql_spec(name: str) -> str:
    """Load the statement in `<name>.sql` with all references expanded."""
    return expand_sql_references(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_sql_references(statement: str) -> str:
    """Replace every `$name` placeholder in `statement` with the named statement as a subquery."""
    template = Template(statement)
    return template.substitute(
        {name: f"(\n{load_sql_spec(name)})" for name in template.get_identifiers()}
    )
