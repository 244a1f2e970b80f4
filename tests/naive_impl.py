"""Plain NumPy versions of the smoothers, written for clarity, used to check the Spark jobs."""

from __future__ import annotations

import numpy as np


def lowess_naive(x, y, frac=0.1, iterations=3):
    """Sequential LOWESS: sorted x, k nearest by a sliding window, tricube, bisquare passes."""
    x = np.asarray(x, float)
    y = np.asarray(y, float)
    order = np.argsort(x, kind="stable")
    xs, ys = x[order], y[order]
    n = len(xs)
    k = min(n, max(2, int(frac * n + 1e-10)))
    rw = np.ones(n)
    fit = np.empty(n)
    for it in range(iterations + 1):
        left = 0
        for i in range(n):
            while left + k < n and xs[i] > (xs[left] + xs[left + k]) / 2.0:
                left += 1
            lo, hi = left, left + k
            radius = max(xs[i] - xs[lo], xs[hi - 1] - xs[i])
            tied = [j for j in range(lo, hi) if xs[j] == xs[i]]
            weights = rw[tied] if rw[tied].sum() > 1e-12 else np.ones(len(tied))
            level = np.average(ys[tied], weights=weights)
            if radius <= 0:
                fit[i] = level
                continue
            d = np.abs(xs[lo:hi] - xs[i]) / radius
            w = np.where(d < 1, (1 - d ** 3) ** 3, 0.0) * rw[lo:hi]
            if (w > 1e-12).sum() < 2:
                fit[i] = level
                continue
            w = w / w.sum()
            mx = (w * xs[lo:hi]).sum()
            var = (w * (xs[lo:hi] - mx) ** 2).sum()
            if var > 0:
                p = w * (1 + (xs[i] - mx) * (xs[lo:hi] - mx) / var)
            else:
                p = w
            fit[i] = (p * ys[lo:hi]).sum()
        if it < iterations:
            res = ys - fit
            s = np.median(np.abs(res))
            if s > 0:
                u = res / (6 * s)
                rw = np.where(np.abs(u) < 1, (1 - u ** 2) ** 2, 0.0)
            else:
                rw = np.ones(n)
    out = np.empty(n)
    out[order] = fit
    return out


def savgol_naive(y, window, polyorder):
    """Savitzky–Golay by explicit least-squares fits; edges from the first/last window fit."""
    y = np.asarray(y, float)
    n = len(y)
    h = window // 2
    out = np.empty(n)
    t = np.arange(window)
    for i in range(n):
        if i < h:
            seg, at = y[:window], i
        elif i >= n - h:
            seg, at = y[n - window:], i - (n - window)
        else:
            seg, at = y[i - h:i + h + 1], h
        coef = np.polyfit(t, seg, polyorder)
        out[i] = np.polyval(coef, at)
    return out
