"""DataFrame operators: contracts, screening, covariance, graph, construction, tracking."""
