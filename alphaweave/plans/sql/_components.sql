reach(ticker, r) AS (
    SELECT ticker, ticker FROM nodes
    UNION
    SELECT reach.ticker, adj.dst FROM reach JOIN adj ON reach.r = adj.src
),
comp AS (SELECT ticker, min(r) AS component FROM reach GROUP BY ticker),
components AS (
    SELECT ticker, component, count(*) OVER (PARTITION BY component) AS component_size FROM comp
)
