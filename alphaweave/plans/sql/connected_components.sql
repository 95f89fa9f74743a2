-- connected components labelled by their smallest ticker
WITH RECURSIVE @@_pairs@@, @@_edges@@, @@_components@@
SELECT ticker, component, component_size FROM components
