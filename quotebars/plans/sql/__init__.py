"""Reference implementations of the queries in plain DuckDB SQL, over views named after the tables.

The statements are written for clarity, not scale, and the tests compare query results against them. In a
statement, `{{name}}` includes the contents of another file in this directory.
"""

import re
from importlib.resources import files


def load_sql(name: str) -> str:
    """Load the statement in `<name>.sql` and expand its includes."""
    return expand_sql(
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_sql(statement: str) -> str:
    """Recursively replace each `{{name}}` in `statement` with the contents of `<name>.sql`."""
    return re.sub(r"\{\{([\w/]+)\}\}", lambda match: load_sql(match[1]), statement)
