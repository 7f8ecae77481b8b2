"""DuckDB SQL stating what a job returns, kept beside the operators as ``<job>.sql``.

Each file reads the tables as views named after them and uses the same
defaults as the job (business date and tax factor from ``ledger_params``).
The test suite runs both and compares the rows.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("loanfeed.operators", "loanfeed.plans", "loanfeed.sources", "loanfeed.streaming")


def names() -> list[str]:
    found = []
    for pkg in _PACKAGES:
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                found.append(entry.name[: -len(".sql")])
    return sorted(found)


def load(name: str) -> str:
    for pkg in _PACKAGES:
        entry = resources.files(pkg) / f"{name}.sql"
        if entry.is_file():
            return entry.read_text(encoding="utf-8")
    raise KeyError(name)


def all_sql() -> dict[str, str]:
    return {n: load(n) for n in names()}
