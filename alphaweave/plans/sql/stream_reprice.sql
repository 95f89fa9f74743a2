-- held positions valued at each trade day's close from the purchase day on
WITH @@_held@@, @@_ticks@@, @@_bars@@
SELECT h.portfolio_id, h.ticker, b.trade_day, h.shares, h.price AS purchase_price, b.close_price,
       h.shares * b.close_price AS dollar_amount,
       CASE WHEN h.price <> 0 THEN b.close_price / h.price - 1 END AS unrealized_return
FROM held h JOIN bars b ON b.ticker = h.ticker
WHERE b.trade_day >= CAST(timezone('UTC', h.as_of_date) AS DATE)
