"""Plain SQL statements of what some jobs compute, kept beside the jobs as their executable
specification. They run on any SQL engine that has the extract tables registered under their names
(``job_head``, ``job_mtl``, ...), and the tests compare each job with its statement. A statement can build on
another one: its name in braces stands for that statement's rows."""

from __future__ import annotations

import re
from importlib import resources


def available() -> list[str]:
    """Names of the jobs that have a statement."""
    folder = resources.files("mfgplan.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def statement(name: str) -> str:
    """The SQL statement for job ``name``."""
    text = (resources.files("mfgplan.plans") / "sql" / f"{name}.sql").read_text()
    return re.sub(r"\{(\w+)\}", lambda other: f"({statement(other[1])})", text)
