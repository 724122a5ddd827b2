"""Population steps of the configuration searches: NSGA-II (Deb et al. 2002) and a particle swarm.

These functions act on the search state only — a population of a few dozen gene vectors in
[0, 1] and their objective rows — never on flows. Evaluating a candidate (fitting and scoring a
detector) is the expensive part and runs as Spark jobs in the search plans; everything here is
seeded, so a search replayed from its logged objectives takes exactly the same steps."""

import numpy as np


def dominates(a: np.ndarray, b: np.ndarray) -> bool:
    """True when ``a`` is no worse than ``b`` in every (minimized) objective and better in one."""
    return bool(np.all(a <= b) and np.any(a < b))


def non_dominated_ranks(obj: np.ndarray) -> np.ndarray:
    """Front number of every row (0 for the non-dominated front), by fast non-dominated sorting."""
    n = len(obj)
    dominated_by = [[] for _ in range(n)]
    count = np.zeros(n, dtype=int)
    for i in range(n):
        for j in range(i + 1, n):
            if dominates(obj[i], obj[j]):
                dominated_by[i].append(j)
                count[j] += 1
            elif dominates(obj[j], obj[i]):
                dominated_by[j].append(i)
                count[i] += 1
    ranks = np.full(n, -1, dtype=int)
    front = [i for i in range(n) if count[i] == 0]
    r = 0
    while front:
        nxt = []
        for i in front:
            ranks[i] = r
            for j in dominated_by[i]:
                count[j] -= 1
                if count[j] == 0:
                    nxt.append(j)
        front, r = nxt, r + 1
    return ranks


def crowding(obj: np.ndarray) -> np.ndarray:
    """Crowding distance within one front: the two ends of any objective get infinity, inner
    rows the sum of their neighbours' normalized gaps; an objective with zero range adds 0."""
    n, m = obj.shape
    d = np.zeros(n)
    if n <= 2:
        return np.full(n, np.inf)
    for k in range(m):
        order = np.argsort(obj[:, k], kind="stable")
        span = obj[order[-1], k] - obj[order[0], k]
        d[order[0]] = d[order[-1]] = np.inf
        if span > 0:
            d[order[1:-1]] += (obj[order[2:], k] - obj[order[:-2], k]) / span
    return d


def rank_and_crowding(obj: np.ndarray):
    ranks = non_dominated_ranks(obj)
    dist = np.zeros(len(obj))
    for r in np.unique(ranks):
        idx = np.where(ranks == r)[0]
        dist[idx] = crowding(obj[idx])
    return ranks, dist


def survive(obj: np.ndarray, size: int) -> np.ndarray:
    """Indices of the ``size`` survivors: whole fronts in rank order, the last front cut by
    descending crowding distance (ties by index)."""
    ranks, dist = rank_and_crowding(obj)
    order = sorted(range(len(obj)), key=lambda i: (ranks[i], -dist[i], i))
    return np.array(order[:size], dtype=int)


def tournament(ranks, dist, rng, n: int) -> np.ndarray:
    """``n`` parents by binary tournament: lower rank wins, then larger crowding, then a coin."""
    a = rng.integers(0, len(ranks), n)
    b = rng.integers(0, len(ranks), n)
    coin = rng.random(n) < 0.5
    better_a = (ranks[a] < ranks[b]) | ((ranks[a] == ranks[b]) & (dist[a] > dist[b])) | \
               ((ranks[a] == ranks[b]) & (dist[a] == dist[b]) & coin)
    return np.where(better_a, a, b)


def sbx(p1: np.ndarray, p2: np.ndarray, rng, prob=0.9, eta=15.0, lo=0.0, hi=1.0):
    """Simulated binary crossover of two parents with bounds; each variable crosses with
    probability one half when the pair crosses at all."""
    c1, c2 = p1.copy(), p2.copy()
    if rng.random() > prob:
        return c1, c2
    for i in range(len(p1)):
        if rng.random() > 0.5 or abs(p1[i] - p2[i]) < 1e-14:
            continue
        y1, y2 = min(p1[i], p2[i]), max(p1[i], p2[i])
        u = rng.random()
        kids = []
        for beta in (1.0 + 2.0 * (y1 - lo) / (y2 - y1), 1.0 + 2.0 * (hi - y2) / (y2 - y1)):
            alpha = 2.0 - beta ** -(eta + 1.0)
            q = (u * alpha) ** (1.0 / (eta + 1.0)) if u <= 1.0 / alpha else \
                (1.0 / (2.0 - u * alpha)) ** (1.0 / (eta + 1.0))
            kids.append(q)
        a = np.clip(0.5 * ((y1 + y2) - kids[0] * (y2 - y1)), lo, hi)
        b = np.clip(0.5 * ((y1 + y2) + kids[1] * (y2 - y1)), lo, hi)
        if rng.random() < 0.5:
            a, b = b, a
        c1[i], c2[i] = a, b
    return c1, c2


def polynomial_mutation(x: np.ndarray, rng, eta=20.0, prob=None, lo=0.0, hi=1.0) -> np.ndarray:
    """Bounded polynomial mutation, each variable with probability ``prob`` (1 / length)."""
    y = x.copy()
    p = 1.0 / len(x) if prob is None else prob
    for i in range(len(x)):
        if rng.random() >= p:
            continue
        d1, d2 = (y[i] - lo) / (hi - lo), (hi - y[i]) / (hi - lo)
        u = rng.random()
        power = 1.0 / (eta + 1.0)
        if u < 0.5:
            dq = (2.0 * u + (1.0 - 2.0 * u) * (1.0 - d1) ** (eta + 1.0)) ** power - 1.0
        else:
            dq = 1.0 - (2.0 * (1.0 - u) + 2.0 * (u - 0.5) * (1.0 - d2) ** (eta + 1.0)) ** power
        y[i] = np.clip(y[i] + dq * (hi - lo), lo, hi)
    return y


def _is_new(x, seen, tol=1e-12):
    return all(np.max(np.abs(x - s)) > tol for s in seen)


def initial_population(size: int, n_var: int, rng) -> np.ndarray:
    """``size`` distinct uniform gene vectors in [0, 1]^n_var."""
    out = []
    while len(out) < size:
        x = rng.random(n_var)
        if _is_new(x, out):
            out.append(x)
    return np.array(out)


def offspring(pop: np.ndarray, obj: np.ndarray, size: int, rng, cx_prob=0.9, cx_eta=15.0, mut_eta=20.0,
              max_rounds=100) -> np.ndarray:
    """``size`` children by tournament, SBX and polynomial mutation, none equal to a parent or
    to another child; if variation keeps repeating vectors, uniform draws fill the rest."""
    ranks, dist = rank_and_crowding(obj)
    kids, seen = [], list(pop)
    for _ in range(max_rounds):
        if len(kids) >= size:
            break
        parents = tournament(ranks, dist, rng, 2 * size)
        for k in range(size):
            a, b = sbx(pop[parents[2 * k]], pop[parents[2 * k + 1]], rng, cx_prob, cx_eta)
            for child in (polynomial_mutation(a, rng, mut_eta), polynomial_mutation(b, rng, mut_eta)):
                if len(kids) < size and _is_new(child, seen):
                    kids.append(child)
                    seen.append(child)
    while len(kids) < size:
        x = rng.random(pop.shape[1])
        if _is_new(x, seen):
            kids.append(x)
            seen.append(x)
    return np.array(kids)


def swarm_step(pos, vel, pbest, gbest, rng, inertia=0.7, c1=1.5, c2=1.5, lo=0.0, hi=1.0):
    """One particle-swarm move: new velocities and clipped positions."""
    r1 = rng.random(pos.shape)
    r2 = rng.random(pos.shape)
    vel = inertia * vel + c1 * r1 * (pbest - pos) + c2 * r2 * (gbest - pos)
    return np.clip(pos + vel, lo, hi), vel
