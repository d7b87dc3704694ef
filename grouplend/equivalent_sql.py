"""Gathers the equivalent SQL constants the operator modules define.

Each operator module may define ``<QUERY>_SQL`` constants: DuckDB SQL over
the source tables (registered as views under their own names) that states
the same result as the query, used to test the Spark plans.
"""

from __future__ import annotations

import importlib

MODULES = [
    "grouplend.operators.labels", "grouplend.operators.member", "grouplend.operators.product",
    "grouplend.operators.savings", "grouplend.operators.group", "grouplend.operators.kyc",
    "grouplend.operators.guarantor", "grouplend.operators.branch", "grouplend.operators.history",
    "grouplend.operators.rings", "grouplend.operators.references", "grouplend.operators.point_in_time",
    "grouplend.operators.portfolio", "grouplend.plans.jobs", "grouplend.streaming.alerts",
    "grouplend.streaming.saving_periods",
]


def collect() -> dict[str, str]:
    out: dict[str, str] = {}
    for name in MODULES:
        module = importlib.import_module(name)
        for attr, value in vars(module).items():
            if (attr.endswith("_SQL") and isinstance(value, str) and not attr.startswith("_")
                    and not attr.endswith("LITERAL_SQL")):
                out[attr[: -len("_SQL")].lower()] = value
    return out
