-- each planned position with the latest traded price of its ticker
WITH @@_held@@, @@_ticks@@
SELECT h.portfolio_id, h.ticker, h.shares, h.price AS purchase_price, h.target_weight,
       l.last_price, l.last_ts, h.shares * l.last_price AS dollar_amount
FROM held h LEFT JOIN last_trade l ON l.ticker = h.ticker
