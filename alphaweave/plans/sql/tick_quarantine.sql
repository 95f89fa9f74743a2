-- invalid ticks of the feed with the reason they were set aside
WITH @@_ticks@@
SELECT tick_id, ticker, ts, price, reason, deliveries, first_ingested_at FROM resolved WHERE reason IS NOT NULL
