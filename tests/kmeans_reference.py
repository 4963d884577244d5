"""A plain NumPy statement of the deterministic k-means the library runs."""

from __future__ import annotations

import numpy as np


def kmeans(keys, recency, z, k=3, max_iter=300, tol=1e-4):
    order = sorted(range(len(keys)), key=lambda i: (recency[i], keys[i]))
    n = len(keys)
    cent = np.array([z[order[((2 * j + 1) * n) // (2 * k)]] for j in range(k)], dtype=float)
    z = np.asarray(z, dtype=float)
    for _ in range(max_iter):
        d = ((z[:, None, :] - cent[None, :, :]) ** 2).sum(axis=2)
        a = d.argmin(axis=1)
        new = cent.copy()
        for j in range(k):
            if (a == j).any():
                new[j] = z[a == j].mean(axis=0)
        shift = ((new - cent) ** 2).sum()
        cent = new
        if shift <= tol:
            break
    d = ((z[:, None, :] - cent[None, :, :]) ** 2).sum(axis=2)
    return d.argmin(axis=1), cent
