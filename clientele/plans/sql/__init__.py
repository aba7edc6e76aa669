"""DuckDB statements that state what the jobs return, used to test them.

Each ``<job>.sql`` file computes the same result as the job of that name over
views named after the tables (order_lines, model_store, line_feed).  Files
starting with ``_`` are shared CTE fragments, spliced in for ``{clean}``,
``{cohort}``, ``{rfm}`` and the like.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text()


def fragments() -> dict[str, str]:
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.startswith("_") and entry.name.endswith(".sql"):
            text = "\n".join(line for line in entry.read_text().splitlines() if not line.startswith("--"))
            out[entry.name[1:-4]] = text.strip()
    return out


def load(name: str) -> str:
    """The statement for job ``name`` with its fragments filled in."""
    text = _read(f"{name}.sql")
    frags = fragments()
    for key, frag in frags.items():
        text = text.replace("{" + key + "}", frag)
    return text.strip()


def names() -> list[str]:
    return sorted(e.name[:-4] for e in resources.files(__package__).iterdir()
                  if e.name.endswith(".sql") and not e.name.startswith("_"))
