-- valid distinct ticks of the feed with their trade day
WITH @@_ticks@@
SELECT tick_id, ticker, ts, price, size, venue, trade_day FROM valid
