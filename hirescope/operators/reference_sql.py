"""Reference SQL for DuckDB: the same queries written independently as plain SQL.

Each ``sql/<name>.sql`` holds one query's final SELECT over shared CTEs from
``sql/_shared.sql`` (cleaning, cohort and dimensions over ``raw_postings``).
Tests run them on DuckDB over the same Parquet tables and compare results.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath("sql", name).read_text()


def reference_sql(name: str) -> str:
    """Full DuckDB SQL of one query: shared CTEs followed by its SELECT."""
    body = _read(f"{name}.sql").strip().rstrip(";")
    return "WITH " + _read("_shared.sql").strip().rstrip(",") + "\n" + body


# Queries whose floating-point results depend on summation order (means,
# variances, higher moments, correlations): equal to the reference only up to
# a relative tolerance, so they are compared approximately.
TOLERANCE_ONLY = frozenset({
    "salary_moments", "variance_f_test", "welch_t_test", "skill_count_trendline",
    "state_dispersion", "state_volume_vs_pay", "wfh_share", "career_moves", "explain_pay_change",
})


def reference_sql_queries(exact_only: bool = False) -> dict[str, str]:
    """Every query that has reference SQL, by name; optionally only the exactly comparable ones."""
    out = {}
    for entry in resources.files(__package__).joinpath("sql").iterdir():
        n = entry.name
        if n.endswith(".sql") and not n.startswith("_"):
            if exact_only and n[:-4] in TOLERANCE_ONLY:
                continue
            out[n[:-4]] = reference_sql(n[:-4])
    return out
