"""In-task graph kernels for bounded graphs (one mandate's shortlist, one component).

These run inside ``applyInPandas`` on a single group whose size is bounded
by the caller (a shortlist of ``top_n`` names, or a component below a size
limit).  Larger graphs use the DataFrame iterations of
:mod:`alphaweave.operators.graph`.
"""

from __future__ import annotations

import heapq

import numpy as np

MAX_STEPS = 1000
TOLERANCE = 1e-6


def eigenvector_centrality(n: int, src, dst, w, max_steps: int = MAX_STEPS,
                           tol: float = TOLERANCE) -> np.ndarray:
    """Weighted power iteration on (A + I) from a uniform start.

    Stops after the first step whose L1 change is below ``n * tol``; returns
    zeros when ``max_steps`` pass without stopping.
    """
    if n == 0:
        return np.zeros(0)
    src = np.asarray(src, dtype=np.int64)
    dst = np.asarray(dst, dtype=np.int64)
    w = np.asarray(w, dtype=float)
    x = np.full(n, 1.0 / n)
    for _ in range(max_steps):
        y = x.copy()
        np.add.at(y, dst, w * x[src])
        np.add.at(y, src, w * x[dst])
        norm = np.sqrt((y * y).sum())
        if norm == 0:
            return np.zeros(n)
        y /= norm
        if np.abs(y - x).sum() < n * tol:
            return y
        x = y
    return np.zeros(n)


def greedy_modularity(n: int, src, dst, w, total_weight: float | None = None,
                      names=None) -> np.ndarray:
    """Greedy agglomerative modularity maximisation (merge the best pair while it helps).

    ``total_weight`` is the weight m of the whole graph; passing the global
    m lets a connected component be solved on its own with the same merge
    gains as in a run over the whole graph.  Ties go to the pair whose
    smallest member names sort first.  Returns a community index per node.
    """
    src = [int(s) for s in src]
    dst = [int(d) for d in dst]
    w = [float(v) for v in w]
    m = float(total_weight if total_weight is not None else sum(w))
    comm = list(range(n))
    if n == 0 or m <= 0:
        return np.asarray(comm)
    label = [str(names[i]) if names is not None else f"{i:012d}" for i in range(n)]
    two_m = 2.0 * m
    deg = [0.0] * n
    links: list[dict[int, float]] = [dict() for _ in range(n)]
    for s, d, v in zip(src, dst, w):
        if s == d:
            continue
        deg[s] += v
        deg[d] += v
        links[s][d] = links[s].get(d, 0.0) + v
        links[d][s] = links[d].get(s, 0.0) + v
    a = [d / two_m for d in deg]
    alive = [True] * n
    version = [0] * n
    members = [[i] for i in range(n)]

    def gain(i, j):
        return 2.0 * (links[i][j] / two_m - a[i] * a[j])

    heap = []
    for i in range(n):
        for j in links[i]:
            if i < j:
                first, second = sorted((label[i], label[j]))
                heapq.heappush(heap, (-gain(i, j), first, second, i, j, version[i], version[j]))
    while heap:
        neg, _, _, i, j, vi, vj = heapq.heappop(heap)
        if not (alive[i] and alive[j]) or vi != version[i] or vj != version[j]:
            continue
        if -neg <= 0:
            break
        # merge j into i
        for k, v in links[j].items():
            if k == i:
                continue
            links[i][k] = links[i].get(k, 0.0) + v
            links[k][i] = links[k].get(i, 0.0) + v
            del links[k][j]
        links[i].pop(j, None)
        links[j] = {}
        a[i] += a[j]
        alive[j] = False
        label[i] = min(label[i], label[j])
        for node in members[j]:
            comm[node] = i
        members[i].extend(members[j])
        members[j] = []
        version[i] += 1
        for k in links[i]:
            first, second = sorted((label[i], label[k]))
            lo, hi = (i, k) if i < k else (k, i)
            heapq.heappush(heap, (-gain(lo, hi), first, second, lo, hi,
                                  version[lo], version[hi]))
    return np.asarray(comm)


def modularity(comm, src, dst, w, total_weight: float | None = None) -> float:
    comm = np.asarray(comm)
    w = np.asarray(w, dtype=float)
    m = float(total_weight if total_weight is not None else w.sum())
    if m <= 0:
        return 0.0
    src = np.asarray(src, dtype=np.int64)
    dst = np.asarray(dst, dtype=np.int64)
    inside = w[comm[src] == comm[dst]].sum()
    deg = np.zeros(len(comm))
    np.add.at(deg, src, w)
    np.add.at(deg, dst, w)
    per = {}
    for c, d in zip(comm, deg):
        per[c] = per.get(c, 0.0) + d
    return float(inside / m - sum((d / (2 * m)) ** 2 for d in per.values()))
