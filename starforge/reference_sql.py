"""Reference SQL (DuckDB dialect) stating what each query returns, used to test the Spark jobs.

Each ``sql/<query>.sql`` file is the body of one query; ``sql/_prefix.sql`` defines the staged
rows and the star tables it reads, over the delivery tables ``log_lines``, ``song_docs`` and
``log_jsonpaths``. Queries whose result has a stated error (sketches), is learned, or comes from
an iterative method have no reference SQL; their tests compare against exact or brute-force
computations instead.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files("starforge").joinpath("sql", name).read_text(encoding="utf-8")


def reference_sql() -> dict[str, str]:
    """Query name -> complete DuckDB statement."""
    prefix = _read("_prefix.sql")
    out = {}
    for entry in sorted(resources.files("starforge").joinpath("sql").iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql") and not entry.name.startswith("_"):
            out[entry.name[:-4]] = prefix + "\n" + entry.read_text(encoding="utf-8")
    return out
