"""Declared schemas of the curated inputs and the derived tables.

Required columns are checked by name only; extra columns pass through.  Known
columns are cast to the types below on read.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, TS, B = T.StringType(), T.DoubleType(), T.LongType(), T.TimestampType(), T.BooleanType()

# Columns of dim_security that every job needs.
DIM_SECURITY_REQUIRED = (
    "ticker", "company_name", "sector", "industry", "country", "currency",
    "exchange", "market_index",
)

# Columns of fact_security_snapshot that every job needs.
SNAPSHOT_REQUIRED = (
    "ticker", "annualised_return", "annualised_volatility", "sharpe_ratio",
    "max_drawdown", "market_cap", "beta", "pe_ratio_ttm", "pe_ratio_forward",
    "price_to_book", "dividend_yield", "eps_ttm", "return_on_equity",
    "debt_to_equity", "ev_ebitda",
)

# Columns of fact_return_covariance.
COVARIANCE_REQUIRED = (
    "ticker_a", "ticker_b", "correlation", "covariance_daily",
    "covariance_annual", "common_trading_days", "sector_a", "sector_b",
)

SNAPSHOT_EXTRA = (
    "trading_days", "date_from", "date_to", "return_on_assets",
    "operating_margin", "profit_margin", "gross_margin", "revenue_growth_yoy",
    "earnings_growth_yoy", "current_ratio", "enterprise_value",
)

FINANCIAL_VALUES = (
    "revenue", "gross_profit", "operating_income", "ebit", "ebitda",
    "net_income", "eps_basic", "eps_diluted", "total_assets", "book_equity",
    "total_debt", "cash", "current_assets", "current_liabilities",
    "operating_cash_flow", "capex", "free_cash_flow", "net_debt",
)


def _struct(pairs):
    return T.StructType([T.StructField(n, t, True) for n, t in pairs])


TABLE_TYPES: dict[str, dict[str, T.DataType]] = {
    "dim_security": {c: S for c in DIM_SECURITY_REQUIRED},
    "fact_security_snapshot": {
        **{c: D for c in SNAPSHOT_REQUIRED},
        "ticker": S, "market_cap": L,
        **{c: D for c in SNAPSHOT_EXTRA},
        "trading_days": L, "date_from": TS, "date_to": TS,
    },
    "fact_return_covariance": {
        "ticker_a": S, "ticker_b": S, "correlation": D, "covariance_daily": D,
        "covariance_annual": D, "common_trading_days": L, "sector_a": S, "sector_b": S,
    },
    "fact_annual_financials": {
        "ticker": S, "fiscal_year": L, "period_end": TS, **{c: D for c in FINANCIAL_VALUES},
    },
    "price_ticks": {
        "tick_id": L, "ticker": S, "ts": TS, "price": D, "size": L, "venue": S,
        "ingested_at": TS,
    },
    "snapshot_deliveries": {"ticker": S, "delivered_at": TS, "pe_ratio_ttm": D, "eps_ttm": D},
    "portfolio_mandates": {
        "portfolio_id": L, "mandate_name": S, "market_index": S, "budget": D,
        "top_n": L, "min_score": D, "correlation_threshold": D,
        "max_position_weight": D, "max_sector_weight": D, "risk_free_rate": D,
        "created_at": TS,
    },
    "portfolio_holdings": {
        "portfolio_id": L, "ticker": S, "shares": L, "price": D,
        "target_weight": D, "leftover_cash": D, "source": S, "as_of_date": TS,
    },
}

TABLE_TYPES["price_ticks_late"] = TABLE_TYPES["price_ticks"]

REQUIRED: dict[str, tuple[str, ...]] = {
    "dim_security": DIM_SECURITY_REQUIRED,
    "fact_security_snapshot": SNAPSHOT_REQUIRED,
    "fact_return_covariance": COVARIANCE_REQUIRED,
    "fact_annual_financials": ("ticker", "fiscal_year"),
    "price_ticks": ("tick_id", "ticker", "ts", "price", "size", "venue", "ingested_at"),
    "price_ticks_late": ("tick_id", "ticker", "ts", "price", "size", "venue", "ingested_at"),
    "snapshot_deliveries": ("ticker", "delivered_at", "pe_ratio_ttm", "eps_ttm"),
    "portfolio_mandates": ("portfolio_id",),
    "portfolio_holdings": ("portfolio_id", "ticker", "shares", "price",
                           "target_weight", "leftover_cash", "source", "as_of_date"),
}

PRICE_TICKS_SCHEMA = _struct(TABLE_TYPES["price_ticks"].items())

# Job defaults of a mandate.
DEFAULT_BUDGET = 1000.0
DEFAULT_POSITION_CAP = 0.10
DEFAULT_SECTOR_CAP = 0.25
DEFAULT_RISK_FREE = 0.02
DEFAULT_MIN_SCORE = 0.5
DEFAULT_TOP_N = 40
DEFAULT_MIN_PEERS = 3
DEFAULT_CORRELATION_THRESHOLD = 0.5
