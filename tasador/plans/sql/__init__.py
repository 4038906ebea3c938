"""Reference SQL for the jobs whose result SQL can state exactly.

Each ``NAME.sql`` computes what the job ``NAME`` returns, over the stored
tables registered as views under their own names (DuckDB dialect).  The test
suite runs them with DuckDB and compares the results with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))


def load(name: str) -> str:
    """The SQL of ``name``; ``{{stages}}`` stands for the shared cleaning and
    feature CTEs of ``_stages.sql``."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    if "{{stages}}" in text:
        stages = resources.files(__name__).joinpath("_stages.sql").read_text().strip()
        text = text.replace("{{stages}}", stages)
    return text
