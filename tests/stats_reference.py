"""Plain-Python statistics used as an independent check of the Spark jobs."""

from __future__ import annotations

import itertools
import math


def betainc(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta I_x(a, b) by Lentz's continued fraction."""
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    if x > (a + 1) / (a + b + 2):
        return 1.0 - betainc(b, a, 1 - x)
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log(1 - x)) / a
    f, c, d = 1.0, 1.0, 0.0
    for i in range(400):
        m = i // 2
        if i == 0:
            num = 1.0
        elif i % 2 == 0:
            num = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        else:
            num = -((a + m) * (a + b + m) * x) / ((a + 2 * m) * (a + 2 * m + 1))
        d = 1.0 + num * d
        d = 1e-300 if abs(d) < 1e-300 else d
        d = 1.0 / d
        c = 1.0 + num / c
        c = 1e-300 if abs(c) < 1e-300 else c
        f *= c * d
        if abs(1.0 - c * d) < 1e-15:
            break
    return front * (f - 1.0)


def t_two_sided(t: float, df: float) -> float:
    if math.isinf(t):
        return 0.0
    return min(1.0, betainc(df / 2, 0.5, df / (df + t * t)))


def normal_two_sided(z: float) -> float:
    return min(1.0, math.erfc(abs(z) / math.sqrt(2)))


def paired_t(d):
    n = len(d)
    if n < 2 or all(x == 0 for x in d):
        return None, None
    mean = sum(d) / n
    sd = math.sqrt(sum((x - mean) ** 2 for x in d) / (n - 1))
    t = math.copysign(math.inf, mean) if sd == 0 else mean / (sd / math.sqrt(n))
    return t, t_two_sided(t, n - 1)


def average_ranks(values):
    order = sorted(values)
    out = []
    for v in values:
        first = order.index(v)
        count = order.count(v)
        out.append(first + (count + 1) / 2)
    return out


def wilcoxon(d):
    """Two-sided signed-rank test; enumerates sign flips where exact."""
    topics = len(d)
    nz = [x for x in d if x != 0]
    n = len(nz)
    if n == 0:
        return None, None
    ranks = average_ranks([abs(x) for x in nz])
    w_plus = sum(r for r, x in zip(ranks, nz) if x > 0)
    w = min(w_plus, n * (n + 1) / 2 - w_plus)
    ties = len(set(abs(x) for x in nz)) < n
    zeros = n < topics
    if (not ties and not zeros and n <= 50) or ((ties or zeros) and topics <= 13):
        if n <= 20:
            sums = [sum(r for r, s in zip(ranks, signs) if s) for signs in itertools.product([0, 1], repeat=n)]
            p = 2 * sum(1 for s in sums if s <= w + 1e-9) / len(sums)
        else:
            counts = [1]
            for i in range(1, n + 1):
                nxt = counts + [0] * i
                for s, c in enumerate(counts):
                    nxt[s + i] += c
                counts = nxt
            p = 2 * sum(counts[: int(w) + 1]) / 2 ** n
        return w, min(1.0, p)
    groups = {}
    for x in nz:
        groups[abs(x)] = groups.get(abs(x), 0) + 1
    var = n * (n + 1) * (2 * n + 1) / 24 - sum(g ** 3 - g for g in groups.values()) / 48
    z = (w - n * (n + 1) / 4) / math.sqrt(var)
    return w, normal_two_sided(z)


def spearman(x, y):
    n = len(x)
    rx, ry = average_ranks(x), average_ranks(y)
    mx, my = sum(rx) / n, sum(ry) / n
    sxy = sum((a - mx) * (b - my) for a, b in zip(rx, ry))
    sxx = sum((a - mx) ** 2 for a in rx)
    syy = sum((b - my) ** 2 for b in ry)
    if sxx == 0 or syy == 0:
        return None, None
    rho = max(-1.0, min(1.0, sxy / math.sqrt(sxx * syy)))
    p = 0.0 if abs(rho) == 1 else t_two_sided(rho * math.sqrt((n - 2) / (1 - rho * rho)), n - 2)
    return rho, p


def kendall(x, y):
    n = len(x)
    s = dis = 0
    for i in range(n):
        for j in range(i + 1, n):
            sign = (x[i] > x[j]) - (x[i] < x[j])
            sign *= (y[i] > y[j]) - (y[i] < y[j])
            s += sign
            dis += sign < 0
    big_n = n * (n - 1) / 2

    def tie_stats(v):
        groups = [v.count(u) for u in set(v)]
        return (sum(g * (g - 1) / 2 for g in groups), sum(g * (g - 1) * (g - 2) for g in groups),
                sum(g * (g - 1) * (2 * g + 5) for g in groups))

    tx, ux, vx = tie_stats(x)
    ty, uy, vy = tie_stats(y)
    if big_n == tx or big_n == ty:
        return None, None
    tau = s / math.sqrt((big_n - tx) * (big_n - ty))
    if tx == 0 and ty == 0 and n <= 33:
        c = min(dis, big_n - dis)
        counts = [1]
        for i in range(1, n + 1):
            nxt = [0] * (len(counts) + i - 1)
            for k, m in enumerate(counts):
                for j in range(i):
                    nxt[k + j] += m
            counts = nxt
        return tau, min(1.0, 2 * sum(counts[: int(c) + 1]) / math.factorial(n))
    var = (2 * big_n * (2 * n + 5) - vx - vy) / 18 + tx * ty / big_n + ux * uy / (18 * big_n * (n - 2))
    return tau, normal_two_sided(s / math.sqrt(var))
