-- daily value of every purchased portfolio marked to the latest trade known by each day's end
WITH @@_held@@, @@_ticks@@, @@_values@@
SELECT * FROM value_by_day
