"""Reference SQL stating what some queries return, one file per query.

Each file is DuckDB SQL over the input tables registered as views under
their own names (``access_lines``, ``ip_ranges``, ``report_requests``).
The tests run them and compare with the Spark jobs.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def oracle_queries() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file beside this module."""
    out = {}
    for name in sorted(os.listdir(_HERE)):
        if name.endswith(".sql"):
            with open(os.path.join(_HERE, name), encoding="utf-8") as f:
                out[name[:-4]] = f.read()
    return out
