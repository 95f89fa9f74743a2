"""Small hand-made input tables with known answers (10 names in 3 sectors)."""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import DataFrame, SparkSession

from alphaweave.sources.tables import conform

#: ticker: sector, P/E, price to book, return on equity, EPS, annual return. All invented.
NAMES = {
    "BRINE": ("Energy", 8.0, 1.6, 0.22, 4.0, 0.07),
    "FLARE": ("Energy", 11.0, 0.9, 0.18, 3.0, 0.09),
    "GUSTO": ("Energy", 6.0, 2.4, 0.05, -1.0, 0.12),
    "TORCH": ("Energy", 19.0, 3.1, 0.11, 2.0, 0.10),
    "AMPER": ("Utilities", 14.0, 1.2, 0.09, 5.0, 0.05),
    "DYNAM": ("Utilities", 14.0, 1.8, 0.12, 2.0, 0.06),
    "VOLTA": ("Utilities", 21.0, 1.5, 0.07, 6.0, 0.04),
    "CLAYS": ("Materials", 9.0, 0.7, 0.16, 7.0, 0.11),
    "FERRO": ("Materials", 12.0, 1.1, 0.03, 1.5, 0.08),
    "QUARZ": ("Materials", 10.0, 2.0, 0.14, 2.5, 0.13),
}
SECTOR_OF = {t: row[0] for t, row in NAMES.items()}
SAME_SECTOR, OTHER_SECTOR, VARIANCE = 0.6, 0.05, 0.09


def correlation(a: str, b: str) -> float:
    return 1.0 if a == b else SAME_SECTOR if SECTOR_OF[a] == SECTOR_OF[b] else OTHER_SECTOR


def dim_security(spark: SparkSession, tickers=None) -> DataFrame:
    rows = [(t, f"{t.title()} plc", SECTOR_OF[t], "General", "Nowhere", "USD", "XTST", "TEST 10")
            for t in (tickers or NAMES)]
    df = spark.createDataFrame(rows, "ticker string, company_name string, sector string, "
                                     "industry string, country string, currency string, "
                                     "exchange string, market_index string")
    return conform(df, "dim_security")


def snapshot(spark: SparkSession, tickers=None, suffix: str = "") -> DataFrame:
    rows = [(t + suffix, gain, 0.3, 0.2, -0.4, 1e9, 1.1, pe, pe, pb, 0.01, eps, roe, 0.6, 8.0)
            for t, (_, pe, pb, roe, eps, gain) in NAMES.items() if tickers is None or t in tickers]
    df = spark.createDataFrame(rows, "ticker string, annualised_return double, "
                                     "annualised_volatility double, sharpe_ratio double, "
                                     "max_drawdown double, market_cap double, beta double, "
                                     "pe_ratio_ttm double, pe_ratio_forward double, "
                                     "price_to_book double, dividend_yield double, eps_ttm double, "
                                     "return_on_equity double, debt_to_equity double, "
                                     "ev_ebitda double")
    return conform(df, "fact_security_snapshot")


def covariance(spark: SparkSession) -> DataFrame:
    rows = [(a, b, correlation(a, b), correlation(a, b) * VARIANCE / 252,
             correlation(a, b) * VARIANCE, 252, SECTOR_OF[a], SECTOR_OF[b])
            for a, b in itertools.combinations_with_replacement(sorted(NAMES), 2)]
    df = spark.createDataFrame(rows, "ticker_a string, ticker_b string, correlation double, "
                                     "covariance_daily double, covariance_annual double, "
                                     "common_trading_days bigint, sector_a string, sector_b string")
    return conform(df, "fact_return_covariance")


def mandates(spark: SparkSession, rows) -> DataFrame:
    """rows: (portfolio_id, budget, top_n, min_score, threshold, cap, sector_cap, rf)."""
    full = [(pid, f"mandate {pid}", None, budget, top_n, min_score, thr, cap, scap, rf,
             dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc))
            for pid, budget, top_n, min_score, thr, cap, scap, rf in rows]
    df = spark.createDataFrame(full, "portfolio_id bigint, mandate_name string, "
                                     "market_index string, budget double, top_n bigint, "
                                     "min_score double, correlation_threshold double, "
                                     "max_position_weight double, max_sector_weight double, "
                                     "risk_free_rate double, created_at timestamp")
    return conform(df, "portfolio_mandates")
