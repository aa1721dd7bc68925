"""Reference SQL for DuckDB: what each query returns, stated independently of the Spark jobs.

The SQL lives in ``plans/sql``: ``warehouse_layers.sql`` defines the silver
and gold layers as common table expressions over the bronze tables, and one
file per query selects from them. Tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"
LAYERS = "warehouse_layers"

# Queries whose output includes a surrogate key that the definition leaves
# open among a customer's repeated dimension rows; tests compare them without
# that key, so they are not offered as whole-row references.
OPEN_KEY_QUERIES = frozenset(
    {"top_customers", "least_active_customers", "revenue_by_customer", "report_customers", "dq_null_fact_keys",
     "customer_dimension_history"}
)


def _body(name: str) -> str:
    lines = (SQL_DIR / f"{name}.sql").read_text().splitlines()
    return "\n".join(line for line in lines if not line.lstrip().startswith("--")).strip()


def reference_sql(name: str) -> str:
    """The full DuckDB statement for one query: the layer CTEs followed by its select."""
    layers = _body(LAYERS)
    body = _body(name)
    if body.upper().startswith("WITH "):
        return f"{layers},\n{body[5:]}"
    return f"{layers}\n{body}"


def reference_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != LAYERS)


ORACLE_SQL: dict[str, str] = {name: reference_sql(name) for name in reference_names() if name not in OPEN_KEY_QUERIES}
