-- the fifteen named measures per index universe and sector
WITH @@_master@@
SELECT market_index, sector, @@_measures@@ FROM sm GROUP BY market_index, sector
