-- per mandate, the value shortlist of its index universe
WITH @@_scored@@, @@_mandates@@
SELECT * FROM shortlists
