"""Lazy DataFrame-to-DataFrame operators.

Modules group operators by subject: ``labels`` (watch lists to training labels),
``signup`` (per-user signup features), ``trading`` (options and second-platform
measures), ``payments`` (cash, card processors and issuers), ``activity`` (feature tables
in narrow, daily, wide, total and running-total layouts), ``flows`` (money between
users), ``monitoring`` (company-wide daily reports and anomalies), ``audit`` (checks on
the training dataset) and ``models`` (fraud scores).

Some operators have a DuckDB statement beside them (``<name>.sql``) stating the same
result independently; the tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """DuckDB statement computing the same rows as the operator ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
