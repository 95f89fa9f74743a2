"""Query plans: each query is a function of (spark, root) returning a DataFrame.

``root`` is the folder holding the input tables; every query reads them in
full and composes the operators of :mod:`alphaweave.operators`.
"""
