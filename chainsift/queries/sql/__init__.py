"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` file is one SELECT over views named as the landed tables
(``raw_transactions``, ``raw_signatures``, ...).  Tests run it with DuckDB
next to the Spark job and compare the rows.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def oracle_queries() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(_HERE)):
        if name.endswith(".sql"):
            with open(os.path.join(_HERE, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out
