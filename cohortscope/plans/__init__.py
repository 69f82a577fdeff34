"""Jobs that bind input folders to operators, and SQL statements of what they return.

The ``sql`` folder holds, for many queries, one DuckDB-dialect statement over the input
tables registered as views under their own names. A statement may embed another query's
statement by writing its name in braces, e.g. ``FROM ({student_risk}) r``. The products of
``BUILT_TABLES`` have no statement; others read them as views of that name.
"""

from __future__ import annotations

import re
from importlib import resources

BUILT_TABLES = ("base_students", "funnel_stage_flags", "early_assess_features",
                "assessment_summary")

_PLACEHOLDER = re.compile(r"\{([a-z_]+)\}")


def _raw_sql(name: str) -> str | None:
    f = resources.files(__package__).joinpath("sql", f"{name}.sql")
    return f.read_text() if f.is_file() else None


def expected_sql(name: str) -> str | None:
    """The statement of what query ``name`` returns, with embedded statements expanded."""
    text = _raw_sql(name)
    if text is None:
        return None

    def expand(match: re.Match) -> str:
        if match.group(1) in BUILT_TABLES:
            return f"SELECT * FROM {match.group(1)}"
        inner = expected_sql(match.group(1))
        if inner is None:
            raise KeyError(f"no statement named {match.group(1)}")
        return inner

    body = "\n".join(line for line in text.splitlines() if not line.startswith("--"))
    return _PLACEHOLDER.sub(expand, body)


def expected_sql_names() -> list[str]:
    d = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in d.iterdir() if p.name.endswith(".sql"))


def reads_built_tables(statement: str) -> bool:
    """Whether a statement needs views of ``BUILT_TABLES`` besides those of the inputs."""
    return any(f"FROM {name}" in statement for name in BUILT_TABLES)
