-- the fifteen named measures over the whole security master
WITH @@_master@@
SELECT @@_measures@@ FROM sm
