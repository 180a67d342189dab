"""SQL statements that state what some jobs return, for checking them with another engine.

Each ``sql/<job>.sql`` reads the tables as views named after them and returns
the rows the job of that name returns, computed in a plain, unoptimised way.
"""

from importlib import resources


def reference_sql() -> dict[str, str]:
    """``{job name: SQL text}`` for every job with a reference statement."""
    folder = resources.files("fleetmetrics.plans") / "sql"
    return {p.name[: -len(".sql")]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
