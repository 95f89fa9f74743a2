-- the fifteen named measures per sector
WITH @@_master@@
SELECT sector, @@_measures@@ FROM sm GROUP BY sector
