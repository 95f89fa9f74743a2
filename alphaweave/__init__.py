"""alphaweave: equity-portfolio analytics as Spark DataFrame jobs.

Curated security, fundamentals and pairwise-covariance tables go in; value
screens, correlation graphs, capped maximum-Sharpe portfolios, whole-share
orders and re-priced track records come out.  Every step is a function from
DataFrames to DataFrames so one job can serve many portfolios at once.
"""

__version__ = "0.1.0"
