-- return and risk of every purchased portfolio over the trade days, and as its plan promised
WITH @@_held@@, @@_ticks@@, @@_values@@, @@_pairs@@,
path AS (
    SELECT portfolio_id, day, total_value AS v, total_value / lag(total_value) OVER w - 1 AS r,
           total_value / max(total_value) OVER w - 1 AS fall
    FROM value_by_day WHERE total_value IS NOT NULL AND day IN (SELECT trade_day FROM valid)
    WINDOW w AS (PARTITION BY portfolio_id ORDER BY day)
),
actual AS (
    SELECT portfolio_id, count(*) AS trade_days, arg_min(v, day) AS start_value, arg_max(v, day) AS end_value,
           stddev_samp(r) * sqrt(252) AS realized_volatility, min(fall) AS max_drawdown
    FROM path GROUP BY 1
),
mu AS (
    SELECT h.portfolio_id, h.ticker, h.target_weight AS w,
           CASE WHEN CAST(s.annualised_return AS VARCHAR) NOT IN ('nan', '-nan') THEN s.annualised_return END AS m
    FROM held h LEFT JOIN fact_security_snapshot s USING (ticker)
),
plan AS (
    SELECT portfolio_id, sum(w * m) / nullif(sum(w) FILTER (WHERE m IS NOT NULL), 0) AS planned_return
    FROM mu GROUP BY 1
),
risk AS (
    SELECT a.portfolio_id, sum(a.w * b.w * p.c) AS var, count(*) - count(a.w * b.w * p.c) AS gaps
    FROM mu a JOIN mu b USING (portfolio_id) LEFT JOIN pair_mean p ON p.x = a.ticker AND p.y = b.ticker
    GROUP BY 1
)
SELECT a.portfolio_id, trade_days, start_value, end_value, end_value / nullif(start_value, 0) - 1 AS period_return,
       realized_volatility, max_drawdown, planned_return,
       CASE WHEN gaps = 0 AND var >= 0 THEN sqrt(greatest(var, 0)) END AS planned_volatility
FROM actual a LEFT JOIN plan USING (portfolio_id) LEFT JOIN risk USING (portfolio_id)
