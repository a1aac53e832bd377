"""Reference SQL (DuckDB dialect) stating the results of some jobs.

Each ``sql/NAME.sql`` file beside this module is a query over views named as
the raw tables that returns what the job ``NAME`` of :mod:`shelfwise.plans.jobs`
returns. Tests run both and compare the rows.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def load_all() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as f:
                out[name[:-4]] = f.read()
    return out
