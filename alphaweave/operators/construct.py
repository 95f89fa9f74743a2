"""Portfolio construction around the per-mandate solver.

Candidates, weights, statistics, audits and allocations are all keyed by
``portfolio_id`` so one job serves every mandate.  Per-mandate work is
bounded by the mandate's shortlist size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alphaweave.operators.screen import implied_price, with_mandate_defaults
from alphaweave.session import stored

PARAMS = ("budget", "max_position_weight", "max_sector_weight", "risk_free_rate")


def mandate_params(mandates: DataFrame) -> DataFrame:
    return with_mandate_defaults(mandates).select("portfolio_id", *PARAMS)


def affordable_candidates(shortlists: DataFrame, snapshot: DataFrame,
                          mandates: DataFrame) -> DataFrame:
    """Shortlisted names with an implied price whose single share fits the cap."""
    prices = snapshot.select("ticker", "annualised_return", implied_price().alias("price"))
    params = mandate_params(mandates).select(
        "portfolio_id", (F.col("max_position_weight") * F.col("budget")).alias("cap"))
    return (within_cap(shortlists.join(params, "portfolio_id").join(prices, "ticker"))
            .select("portfolio_id", "ticker", "sector", "annualised_return", "price", "cap",
                    "value_score"))


def within_cap(df: DataFrame, price: str = "price", cap: str = "cap") -> DataFrame:
    """Names whose single share fits the position cap (inclusive); unpriced names drop."""
    return df.where(F.col(price).isNotNull() & (F.col(price) <= F.col(cap)))


def require_prices(targets: DataFrame) -> None:
    """Fail when a target weight has no price to buy it at."""
    from alphaweave.operators.contracts import MAX_EXAMPLES, PortfolioDefect
    unpriced = targets.where(F.col("price").isNull()).select("portfolio_id", "ticker")
    some = unpriced.limit(MAX_EXAMPLES).collect()
    if some:
        raise PortfolioDefect(f"{unpriced.count()} weighted names have no price, "
                              f"such as {[tuple(r) for r in some]}")


def clean_weight(col: str = "weight"):
    """Tiny weights to zero, the rest rounded half away from zero to 5 places."""
    w = F.col(col)
    return F.when(F.abs(w) < 1e-4, F.lit(0.0)).otherwise(F.round(w, 5))


def clean_weights(weights: DataFrame, col: str = "weight") -> DataFrame:
    return (weights.withColumn("raw_weight", F.col(col))
            .withColumn(col, clean_weight("raw_weight"))
            .where(F.col(col) != 0))


def _sector_key():
    """Sector as a cap group; a null sector is one group of its own."""
    return F.coalesce(F.col("sector"), F.lit("\u0000"))


def candidate_pairs(cov: DataFrame, candidates: DataFrame) -> DataFrame:
    """Unordered candidate pairs per portfolio with C = mean of the two directions."""
    from alphaweave.operators.covariance import group_pairs, pair_values, restrict_to
    values = pair_values(restrict_to(cov, candidates.select("ticker"))).select(
        "ticker_lo", "ticker_hi", F.col("covariance_mean").alias("c"))
    pairs = group_pairs(candidates, "portfolio_id", ordered=False)
    return (pairs.join(values, (pairs["x"] == values["ticker_lo"])
                       & (pairs["y"] == values["ticker_hi"]), "left")
            .select("portfolio_id", "x", "y", "c"))


def portfolio_stats(weights: DataFrame, cov: DataFrame, params: DataFrame) -> DataFrame:
    """Expected return, variance, volatility and Sharpe ratio per portfolio.

    ``weights`` has portfolio_id, ticker, weight, annualised_return.  The
    quadratic form is a join of the weight table with the unordered pair
    table, summed per portfolio (off-diagonal terms counted twice).
    """
    pairs = candidate_pairs(cov, weights)
    wx = weights.select("portfolio_id", F.col("ticker").alias("x"), F.col("weight").alias("wx"))
    wy = weights.select("portfolio_id", F.col("ticker").alias("y"), F.col("weight").alias("wy"))
    terms = pairs.join(wx, ["portfolio_id", "x"]).join(wy, ["portfolio_id", "y"])
    factor = F.when(F.col("x") == F.col("y"), 1.0).otherwise(2.0)
    var = terms.groupBy("portfolio_id").agg(
        F.sum(F.col("wx") * F.col("wy") * F.col("c") * factor).alias("_var"),
        F.count(F.when(F.col("c").isNull(), 1)).alias("_gaps"))
    ret = weights.groupBy("portfolio_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("names"),
        F.sum(F.col("weight") * F.col("annualised_return")).alias("_ret"),
        F.count("annualised_return").alias("_mus"))
    out = ret.join(var, "portfolio_id", "left").join(params, "portfolio_id", "left")
    expected = F.when(F.col("_mus") == F.col("names"), F.col("_ret"))
    variance = F.when(F.col("_gaps") == 0, F.col("_var"))
    vol = F.sqrt(variance)
    return out.select(
        "portfolio_id", "names", expected.alias("expected_return"), variance.alias("variance"),
        vol.alias("volatility"),
        F.when(vol != 0, (expected - F.col("risk_free_rate")) / vol).alias("sharpe"))


def constraint_audit(weights: DataFrame, params: DataFrame) -> DataFrame:
    per_sector = (weights.groupBy("portfolio_id", _sector_key().alias("_s"))
                  .agg(F.sum("weight").alias("_sum")))
    sectors = per_sector.groupBy("portfolio_id").agg(F.max("_sum").alias("max_sector_sum"))
    totals = weights.groupBy("portfolio_id").agg(F.sum("weight").alias("weight_sum"),
                                                 F.max("weight").alias("max_weight"))
    out = totals.join(sectors, "portfolio_id").join(params, "portfolio_id", "left")
    one = F.abs(F.col("weight_sum") - 1) <= 1e-4
    pos = F.col("max_weight") <= F.col("max_position_weight") + 1e-6
    sec = F.col("max_sector_sum") <= F.col("max_sector_weight") + 1e-6
    return out.select("portfolio_id", "weight_sum", "max_weight", "max_sector_sum",
                      one.alias("sums_to_one"), pos.alias("within_position_cap"),
                      sec.alias("within_sector_cap"), (one & pos & sec).alias("all_ok"))


def greedy_vertex(scored: DataFrame) -> DataFrame:
    """Best feasible allocation for a linear score g under the nested caps.

    The feasible set (sum 1, 0 <= v <= p, sector sums <= s) is the base
    polytope of a laminar polymatroid, so filling names in descending g
    order, each as far as its caps allow, maximises g.v.  Two running sums
    express the fill: within a sector the r-th name can take
    clamp(s - (r-1)p, 0, p); overall a name takes what is left of 1.
    Windows are per portfolio (bounded by its candidate count).
    """
    order = [F.col("g").desc(), F.col("ticker").asc()]
    in_sector = Window.partitionBy("portfolio_id", _sector_key()).orderBy(*order)
    r = F.row_number().over(in_sector)
    p, s = F.col("max_position_weight"), F.col("max_sector_weight")
    room = F.greatest(F.lit(0.0), F.least(p, s - (r - 1) * p))
    u = scored.withColumn("_u", room)
    before = Window.partitionBy("portfolio_id").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    left = F.greatest(F.lit(0.0), 1 - F.coalesce(F.sum("_u").over(before), F.lit(0.0)))
    return u.withColumn("v", F.least(F.col("_u"), left))


def optimality_gap(weights: DataFrame, cov: DataFrame, params: DataFrame) -> DataFrame:
    """Best first-order Sharpe improvement over the feasible set, per portfolio."""
    pairs = candidate_pairs(cov, weights)
    directed = (pairs.select("portfolio_id", "x", "y", "c")
                .unionByName(pairs.where(F.col("x") != F.col("y"))
                             .select("portfolio_id", F.col("y").alias("x"), F.col("x").alias("y"),
                                     "c")))
    wy = weights.select("portfolio_id", F.col("ticker").alias("y"), F.col("weight").alias("wy"))
    cw = (directed.join(wy, ["portfolio_id", "y"])
          .groupBy("portfolio_id", F.col("x").alias("ticker"))
          .agg(F.sum(F.col("c") * F.col("wy")).alias("cw"),
               F.count(F.when(F.col("c").isNull(), 1)).alias("_gaps")))
    base = weights.join(cw, ["portfolio_id", "ticker"], "left").join(params, "portfolio_id")
    totals = base.groupBy("portfolio_id").agg(
        F.sum(F.col("weight") * F.col("cw")).alias("var"),
        F.sum(F.col("weight") * F.col("annualised_return")).alias("wmu"),
        F.count(F.lit(1)).alias("_n"), F.count("annualised_return").alias("_mus"),
        F.sum(F.coalesce(F.col("_gaps"), F.lit(1))).alias("_gaps"))
    valid = (F.col("_mus") == F.col("_n")) & (F.col("_gaps") == 0) & (F.col("var") > 0)
    totals = totals.withColumn("sigma", F.when(valid, F.sqrt("var")))
    g = (F.col("annualised_return") / F.col("sigma")
         - (F.col("wmu") - F.col("risk_free_rate")) * F.col("cw") / F.col("sigma") ** 3)
    scored = base.join(totals.select("portfolio_id", "sigma", "wmu"), "portfolio_id") \
        .withColumn("g", g)
    filled = greedy_vertex(scored.where(F.col("sigma").isNotNull()))
    best = filled.groupBy("portfolio_id").agg(
        F.sum(F.col("g") * (F.col("v") - F.col("weight"))).alias("_gap"),
        F.sum("v").alias("_filled"))
    out = (totals.join(params, "portfolio_id")
           .join(best, "portfolio_id", "left"))
    sharpe = (F.col("wmu") - F.col("risk_free_rate")) / F.col("sigma")
    return out.select("portfolio_id", sharpe.alias("sharpe"),
                      F.when(F.col("sigma").isNotNull() & (F.col("_filled") >= 1 - 1e-9),
                             F.col("_gap")).alias("gap"))


def floor_allocation(weights: DataFrame, params: DataFrame) -> DataFrame:
    """Shares rounded down from each target amount, with the cash left over."""
    out = weights.join(params.select("portfolio_id", "budget"), "portfolio_id")
    shares = F.floor(F.col("target_weight") * F.col("budget") / F.col("price")).cast("bigint")
    out = out.withColumn("shares", shares) \
        .withColumn("dollar_amount", F.col("shares") * F.col("price"))
    spent = F.sum("dollar_amount").over(Window.partitionBy("portfolio_id"))
    return out.withColumn("leftover_cash", F.col("budget") - spent)


ALLOCATION_SCHEMA = ("portfolio_id bigint, ticker string, target_weight double, price double, "
                     "shares bigint, dollar_amount double, weight double, leftover_cash double")


def _top_up(pdf):
    """Greedy whole-share top-up of one portfolio after the floor allocation."""
    import numpy as np
    import pandas as pd
    pdf = pdf.sort_values("ticker").reset_index(drop=True)
    budget = float(pdf["budget"].iloc[0])
    price = pdf["price"].to_numpy(dtype=float)
    target = pdf["target_weight"].to_numpy(dtype=float)
    shares = pdf["shares"].to_numpy(dtype=np.int64).copy()
    tickers = pdf["ticker"].tolist()
    # order of preference among equal shortfalls: higher target, then ticker
    tie = sorted(range(len(tickers)), key=lambda i: (-target[i], tickers[i]))
    rank = np.empty(len(tickers), dtype=np.int64)
    rank[tie] = np.arange(len(tickers))
    while True:
        invested = float((shares * price).sum())
        cash = budget - invested
        current = shares * price / invested if invested > 0 else np.zeros(len(shares))
        shortfall = target - current
        ok = (price <= cash) & (shortfall > 0)
        if not ok.any():
            break
        idx = np.flatnonzero(ok)
        best = idx[np.lexsort((rank[idx], -shortfall[idx]))[0]]
        shares[best] += 1
    dollars = shares * price
    leftover = budget - float(dollars.sum())
    out = pd.DataFrame({
        "portfolio_id": pdf["portfolio_id"].astype("int64"), "ticker": tickers,
        "target_weight": target, "price": price, "shares": shares,
        "dollar_amount": dollars, "weight": dollars / budget, "leftover_cash": leftover})
    return out[out["shares"] > 0]


def share_allocation(floor: DataFrame) -> DataFrame:
    """Whole-share orders: floor shares, then one share at a time to the most
    under-weight affordable name, per portfolio in its own task."""
    require_prices(floor)
    cols = floor.select("portfolio_id", "ticker", "target_weight", "price", "shares", "budget")
    return cols.groupBy("portfolio_id").applyInPandas(_top_up, ALLOCATION_SCHEMA)


def mandate_feasibility(candidates: DataFrame, cov: DataFrame, mandates: DataFrame) -> DataFrame:
    """Per mandate, whether the capped maximum-Sharpe problem can be posed, and why not."""
    params = mandate_params(mandates)
    with_mu = candidates.where(F.col("annualised_return").isNotNull())
    from alphaweave.operators.covariance import missing_pairs
    gaps = (missing_pairs(cov, with_mu).groupBy("portfolio_id")
            .agg(F.count(F.lit(1)).alias("_gaps")))
    sectors = (with_mu.groupBy("portfolio_id", _sector_key().alias("_s"))
               .agg(F.count(F.lit(1)).alias("_members")))
    reach = (sectors.join(params, "portfolio_id")
             .groupBy("portfolio_id")
             .agg(F.sum(F.least(F.col("max_sector_weight"),
                                F.col("_members") * F.col("max_position_weight")))
                  .alias("max_investable")))
    counts = candidates.groupBy("portfolio_id").agg(
        F.count("annualised_return").alias("_n"),
        F.count(F.when(F.col("annualised_return").isNull(), 1)).alias("_missing"),
        F.max("annualised_return").alias("_best"))
    out = (params.join(counts, "portfolio_id", "left").join(gaps, "portfolio_id", "left")
           .join(reach, "portfolio_id", "left"))
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    gaps_n = F.coalesce(F.col("_gaps"), F.lit(0)).cast("bigint")
    inv = F.coalesce(F.col("max_investable"), F.lit(0.0))
    best = F.col("_best") - F.col("risk_free_rate")
    status = (F.when(n < 2, "too_few_candidates")
              .when(gaps_n > 0, "missing_covariance")
              .when(inv < 1 - 1e-9, "infeasible")
              .when(best.isNull() | (best <= 0), "no_excess_return")
              .otherwise("ok"))
    return out.select("portfolio_id", n.alias("candidates"),
                      F.coalesce(F.col("_missing"), F.lit(0)).cast("bigint").alias("missing_returns"),
                      gaps_n.alias("missing_pairs"), inv.alias("max_investable"),
                      best.alias("best_excess"), status.alias("status"))


WEIGHT_SCHEMA = "portfolio_id bigint, ticker string, sector string, weight double"


def _solve_group(key, names_pdf, pairs_pdf):
    import numpy as np
    import pandas as pd
    from alphaweave.operators import solver
    names_pdf = names_pdf.sort_values("ticker").reset_index(drop=True)
    tickers = names_pdf["ticker"].tolist()
    index = {t: i for i, t in enumerate(tickers)}
    n = len(tickers)
    c = np.zeros((n, n))
    for x, y, v in zip(pairs_pdf["x"], pairs_pdf["y"], pairs_pdf["c"]):
        i, j = index[x], index[y]
        c[i, j] = c[j, i] = v
    first = names_pdf.iloc[0]
    w = solver.max_sharpe(names_pdf["annualised_return"].to_numpy(dtype=float), c,
                          names_pdf["sector"].tolist(), float(first["max_position_weight"]),
                          float(first["max_sector_weight"]), float(first["risk_free_rate"]))
    # Without an answer no row has weight; the filter below then keeps the columns' types.
    cleaned = np.zeros(n) if w is None else solver.clean(w)
    out = pd.DataFrame({"portfolio_id": np.int64(key[0]), "ticker": tickers,
                        "sector": names_pdf["sector"].tolist(), "weight": cleaned})
    return out[out["weight"] > 0]


def optimal_weights(candidates: DataFrame, cov: DataFrame, mandates: DataFrame,
                    feasibility: DataFrame | None = None) -> DataFrame:
    """Capped maximum-Sharpe weights for every mandate whose status is ok.

    A mandate whose optimum was not reached has no weights; see :func:`final_status`.
    ``feasibility`` should be a stored table, as it is read next to the solver's inputs.
    Candidates and their pair covariances are co-grouped by portfolio, so
    each mandate's problem (bounded by its shortlist) is solved in one task
    and all mandates solve in parallel.
    """
    status = feasibility if feasibility is not None else \
        stored(mandate_feasibility(candidates, cov, mandates), "mandate-status")
    ok = status.where(F.col("status") == "ok").select("portfolio_id")
    params = mandate_params(mandates)
    names = (candidates.where(F.col("annualised_return").isNotNull())
             .join(ok, "portfolio_id", "left_semi").join(params, "portfolio_id")
             .select("portfolio_id", "ticker", "sector", "annualised_return",
                     "max_position_weight", "max_sector_weight", "risk_free_rate"))
    pairs = candidate_pairs(cov, names).select(
        F.col("portfolio_id").alias("_pid"), "x", "y", "c")
    return (names.groupBy("portfolio_id").cogroup(pairs.groupBy("_pid"))
            .applyInPandas(_solve_group, WEIGHT_SCHEMA))


def final_status(status: DataFrame, targets: DataFrame) -> DataFrame:
    """Feasibility with what became of the mandates that could be posed.

    ``targets`` holds the solver's weights with their ``price``. Without weights a mandate is
    ``not_solved``; with a weight that has no price it is ``missing_price``.
    """
    solved = targets.groupBy("portfolio_id").agg(
        F.count(F.when(F.col("price").isNull(), 1)).alias("_unpriced"))
    rows = status.join(solved, "portfolio_id", "left")
    posed = F.col("status") == "ok"
    return rows.withColumn("status", F.when(posed & F.col("_unpriced").isNull(), "not_solved")
                           .when(posed & (F.col("_unpriced") > 0), "missing_price")
                           .otherwise(F.col("status"))).drop("_unpriced")


#: What a reader is told about each status that leaves a mandate without a portfolio.
MESSAGES = {
    "too_few_candidates": "fewer than two affordable names with a known return",
    "missing_covariance": "the covariance table lacks pairs of candidates",
    "infeasible": "the position and sector caps leave money that no candidate may take",
    "no_excess_return": "no candidate returns more than the risk-free rate",
    "not_solved": "the optimum was not reached",
    "missing_price": "weighted names have no price to buy them at",
}


def mandate_errors(status: DataFrame, candidates: DataFrame, cov: DataFrame,
                   targets: DataFrame) -> DataFrame:
    """One row per mandate without a portfolio: ``error``, the ``tickers`` it is about, ``message``.

    ``status`` is that of :func:`final_status`, ``targets`` the weights with their prices.
    """
    from alphaweave.operators.covariance import missing_pairs
    known = candidates.where(F.col("annualised_return").isNotNull())
    failed = status.where(F.col("status") != "ok").select("portfolio_id", F.col("status").alias("error"))

    def of(error: str, names: DataFrame) -> DataFrame:
        return names.join(failed.where(F.col("error") == error).select("portfolio_id"),
                          "portfolio_id", "left_semi").select("portfolio_id", "ticker")

    gaps = missing_pairs(cov, of("missing_covariance", known)).select(
        "portfolio_id", F.explode(F.array("ticker_lo", "ticker_hi")).alias("ticker"))
    about = of("too_few_candidates", known).union(gaps).union(
        of("missing_price", targets.where(F.col("price").isNull())))
    lists = about.groupBy("portfolio_id").agg(F.sort_array(F.collect_set("ticker")).alias("tickers"))
    texts = F.create_map(*[F.lit(x) for pair in MESSAGES.items() for x in pair])
    return failed.join(lists, "portfolio_id", "left").select(
        "portfolio_id", "error", F.coalesce("tickers", F.array().cast("array<string>")).alias("tickers"),
        texts[F.col("error")].alias("message"))
