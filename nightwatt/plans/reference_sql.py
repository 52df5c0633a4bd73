"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each ``sql/<job>.sql`` holds the final SELECT of one job; ``sql/prelude.sql`` defines
the shared model as CTEs over the six input tables registered under their own names.
They are independent restatements of the rules, used to test the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

from nightwatt.plans.jobs import AS_OF, AS_OF_LATER, DEFAULT_MONTH


def _read(name: str) -> str:
    return resources.files("nightwatt.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the jobs with reference SQL."""
    folder = resources.files("nightwatt.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir()
                  if p.name.endswith(".sql") and p.name != "prelude.sql")


def reference_sql(name: str, month: int = DEFAULT_MONTH, as_of: str = AS_OF,
                  as_of_later: str = AS_OF_LATER) -> str:
    """Complete SQL for job ``name``: the shared CTEs, then the job's SELECT."""
    text = _read("prelude") + "\n" + _read(name)
    return (text.replace("{month}", str(int(month))).replace("{as_of}", as_of)
            .replace("{as_of_later}", as_of_later))
