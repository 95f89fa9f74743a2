-- each purchased portfolio against its index universe, by sector: weights, returns and their effects
WITH @@_ticks@@, @@_bars@@, @@_held@@,
moves AS (
    SELECT ticker, arg_max(close_price, trade_day) / arg_min(close_price, trade_day) - 1 AS r FROM bars GROUP BY 1
),
own AS (
    SELECT h.portfolio_id, d.sector, sum(h.shares * h.price) AS w, sum(h.shares * h.price * m.r) AS wr
    FROM held h JOIN moves m USING (ticker) JOIN dim_security d USING (ticker)
    WHERE h.price > 0 AND CAST(h.price AS VARCHAR) NOT IN ('nan', '-nan') GROUP BY 1, 2
),
universe AS (
    SELECT p.portfolio_id, d.sector, sum(s.market_cap::DOUBLE) AS w, sum(s.market_cap::DOUBLE * m.r) AS wr
    FROM portfolio_mandates p JOIN dim_security d ON p.market_index IS NULL OR d.market_index = p.market_index
    JOIN fact_security_snapshot s USING (ticker) JOIN moves m USING (ticker)
    WHERE s.market_cap > 0 GROUP BY 1, 2
),
base AS (SELECT portfolio_id, sum(w) AS w, sum(wr) / sum(w) AS b FROM universe GROUP BY 1),
total AS (SELECT portfolio_id, sum(w) AS w FROM own GROUP BY 1),
cells AS (SELECT portfolio_id, sector FROM own UNION SELECT portfolio_id, sector FROM universe),
j AS (
    SELECT c.portfolio_id, c.sector, coalesce(o.w, 0) / t.w AS pw, coalesce(u.w, 0) / b.w AS uw,
           o.wr / o.w AS pr, u.wr / u.w AS ur, b.b
    FROM cells c JOIN total t USING (portfolio_id) JOIN base b USING (portfolio_id)
    LEFT JOIN own o ON o.portfolio_id = c.portfolio_id AND o.sector IS NOT DISTINCT FROM c.sector
    LEFT JOIN universe u ON u.portfolio_id = c.portfolio_id AND u.sector IS NOT DISTINCT FROM c.sector
)
SELECT portfolio_id, sector, pw AS portfolio_weight, uw AS universe_weight, pr AS portfolio_return,
       ur AS universe_return, (pw - uw) * (coalesce(ur, b) - b) AS allocation_effect,
       CASE WHEN pw = 0 THEN 0 ELSE pw * (pr - coalesce(ur, b)) END AS selection_effect
FROM j
