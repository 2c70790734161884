"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<job>.sql`` beside the job modules is named for the job it states and
reads the study tables as views under their own names.  The test suite runs
the job and the SQL over the same files and compares the results."""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The SQL text of ``<name>.sql``."""
    return resources.files("halyard.plans").joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files("halyard.plans").iterdir()
                  if p.name.endswith(".sql"))
