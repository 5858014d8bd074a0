"""DuckDB reference SQL for the jobs whose answer plain SQL can state.

Each ``sql/<job>.sql`` file computes, straight from the flat input tables (registered as views
under their own names), the rows the job of that name returns. Tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name to its reference SQL."""
    folder = resources.files("unfurl.jobs").joinpath("sql")
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
