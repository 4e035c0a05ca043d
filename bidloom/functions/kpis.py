"""Definitions of the nine ad delivery KPIs.

Conditions are SQL strings so that the DataFrame reports and the SQL functions used by analysts
share one definition. Every condition treats a null field as 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

BID = "iseffective = 1 AND isbilling = 1 AND isbid = 1 AND adorderid != 0"
WIN = "iseffective = 1 AND isbilling = 1 AND iswin = 1"
IMPRESSION = "requestmode = 2 AND iseffective = 1"
CLICK = "requestmode = 3 AND iseffective = 1"

_INDEPENDENT_RULES = {
    "raw_requests": "requestmode = 1 AND processnode >= 1",
    "valid_requests": "requestmode = 1 AND processnode >= 2",
    "ad_requests": "requestmode = 1 AND processnode = 3",
    "bids": BID,
    "wins": WIN,
    "impressions": IMPRESSION,
    "clicks": CLICK,
}

# Filter conditions for each count KPI. Under the exclusive rules, a bid never also counts as a win,
# and events with `processnode` above 3 are not counted as requests.
RULE_SETS = {
    "independent": _INDEPENDENT_RULES,
    "exclusive": {
        **_INDEPENDENT_RULES,
        "raw_requests": "requestmode = 1 AND processnode IN (1, 2, 3)",
        "valid_requests": "requestmode = 1 AND processnode IN (2, 3)",
        "wins": f"{WIN} AND ({BID}) IS NOT TRUE",
    },
}

# Price column that each amount KPI sums over wins. Prices are CPM (per thousand impressions).
AMOUNT_PRICE_COLUMNS = {"ad_spend": "winprice", "ad_cost": "adpayment"}
PRICE_UNIT = 1000

COUNT_KPIS = tuple(_INDEPENDENT_RULES)
KPIS = (*COUNT_KPIS, *AMOUNT_PRICE_COLUMNS)
KPI_INPUT_COLUMNS = (
    "requestmode",
    "processnode",
    "iseffective",
    "isbilling",
    "isbid",
    "iswin",
    "adorderid",
    "winprice",
    "adpayment",
)


def kpi_schema(names: Sequence[str] = KPIS) -> str:
    """Return DDL column definitions for the given KPIs."""
    return ", ".join(
        f"{name} {'double' if name in AMOUNT_PRICE_COLUMNS else 'long'}"
        for name in names
    )


def condition_sql(name: str, rules: str = "independent") -> str:
    """Return the SQL condition that selects the events contributing to a KPI."""
    if rules not in RULE_SETS:
        raise ValueError(
            f"unknown KPI rules {rules!r}; choose from {', '.join(RULE_SETS)}"
        )
    if name not in KPIS:
        raise ValueError(f"unknown KPI {name!r}; choose from {', '.join(KPIS)}")
    return RULE_SETS[rules]["wins" if name in AMOUNT_PRICE_COLUMNS else name]


def amount(price_column: str, condition: str) -> Column:
    """Sum a CPM price column over events matching a SQL condition and convert it to a monetary amount."""
    return F.expr(
        f"coalesce(sum(CASE WHEN {condition} THEN {price_column} END), 0) / {PRICE_UNIT}"
    )


def kpi(name: str, rules: str = "independent") -> Column:
    """Build the aggregate expression for a KPI. It evaluates to 0 if no events match."""
    condition = condition_sql(name, rules)
    if name in AMOUNT_PRICE_COLUMNS:
        return amount(AMOUNT_PRICE_COLUMNS[name], condition).alias(name)
    return F.count_if(F.expr(condition)).alias(name)
