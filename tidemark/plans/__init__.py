"""Whole jobs over a table root: each function reads the tables it needs from
``root`` and returns its result as a DataFrame (jobs that write also write)."""

from importlib import resources


import re

_PART = re.compile(r"\{\{(\w+)\}\}")


def _sql_text(name: str) -> str:
    folder = resources.files(__name__)
    for candidate in (f"{name}.sql", f"_{name}.sql"):
        path = folder.joinpath(candidate)
        if path.is_file():
            return path.read_text()
    raise KeyError(name)


def reference_sql(name: str) -> str:
    """DuckDB SQL that states what the job ``name`` returns, over views named
    after the tables; kept beside the jobs as their executable definition.
    ``{{part}}`` stands for the text of ``part.sql`` or ``_part.sql``, so that
    definitions built on another job's result can name it."""
    text = _sql_text(name)
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    body = "\n".join(lines).strip().rstrip(";")
    return _PART.sub(lambda m: "(" + reference_sql(m.group(1)) + ")", body)


def reference_sql_names() -> list[str]:
    """Names of the jobs with a SQL definition."""
    return sorted(
        p.name[:-4] for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )
