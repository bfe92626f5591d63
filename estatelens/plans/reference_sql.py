"""Reference SQL (DuckDB dialect) that states what a query returns.

Each ``sql/<name>.sql`` file computes one query's result from the source
tables, registered as views under their names. Files may refer to the two
shared views ``dedup_raw_listings`` and ``clean_listings``; ``reference_sql``
prepends their definitions. The tests run both engines and compare.
"""

from __future__ import annotations

from importlib import resources

_SHARED = ["dedup_raw_listings", "clean_listings"]


def _read(name: str) -> str:
    text = resources.files("estatelens.plans").joinpath(f"sql/{name}.sql").read_text()
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def available() -> list[str]:
    folder = resources.files("estatelens.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The full DuckDB query for ``name``, shared views included."""
    body = _read(name)
    ctes = [f"{v} AS ({_read(v)})" for v in _SHARED if v != name]
    if name == "clean_listings":
        ctes = [f"dedup_raw_listings AS ({_read('dedup_raw_listings')})"]
    if name == "dedup_raw_listings":
        return body
    return "WITH " + ", ".join(ctes) + f"\nSELECT * FROM ({body}) AS q"
