-- one-line summary of the correlation graph
WITH RECURSIVE @@_pairs@@, @@_edges@@, @@_components@@
SELECT (SELECT count(*) FROM nodes) AS nodes,
       (SELECT count(*) FROM edges) AS edges,
       (SELECT count(DISTINCT component) FROM components) AS components,
       (SELECT count(*) FROM degree WHERE degree = 0) AS isolated_nodes,
       (SELECT max(component_size) FROM components) AS largest_component,
       (SELECT coalesce(sum(weight), 0.0) FROM edges) AS total_weight
