"""Reference SQL for the queries, in DuckDB's dialect. The tests validate job output against it.

Each statement is stored in the `sql` directory of its query's package. Within a statement, `@name(a, b)` expands to
the shared fragment `name.sql` in this directory, with `$1` and `$2` replaced by `a` and `b`.
"""

from __future__ import annotations

import re
from importlib.resources import files

_FRAGMENT_PATTERN = re.compile(r"@(\w+)\(([\w, ]*)\)")


def statement(package: str, name: str) -> str:
    """Return the fully expanded SQL for a query in `playlake.<package>`, written against the source tables."""
    return expand_fragments(
        files(f"playlake.{package}").joinpath("sql", f"{name}.sql").read_text("utf-8")
    )


def expand_fragments(sql: str) -> str:
    """Recursively expand the shared fragment references in a SQL statement."""

    def render_fragment(match: re.Match[str]) -> str:
        fragment = (
            files(__name__).joinpath(f"{match[1]}.sql").read_text("utf-8").strip()
        )
        for position, argument in enumerate(match[2].split(","), start=1):
            fragment = fragment.replace(f"${position}", argument.strip())
        return f"({expand_fragments(fragment)})"

    return _FRAGMENT_PATTERN.sub(render_fragment, sql)
