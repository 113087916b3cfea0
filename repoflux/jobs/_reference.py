"""Access to the reference SQL files kept beside the jobs.

Each ``<query>.sql`` file in this folder states in DuckDB SQL, over views
named after the input tables, what the query of that name returns. The tests
run it and compare it with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql")
    )
