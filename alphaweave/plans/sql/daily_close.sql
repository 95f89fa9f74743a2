-- daily open, high, low, close, tick count and volume per ticker
WITH @@_ticks@@, @@_bars@@
SELECT * FROM bars
