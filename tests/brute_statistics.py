"""In-memory reference implementations of the statistics, using the textbook formulas."""

import math
from statistics import NormalDist

import numpy as np
import pandas as pd

NORMAL = NormalDist()


def student_p_value(t: float, dof: int) -> float:
    """Return the two-sided p-value, using the finite series for integer degrees of freedom."""
    angle = math.atan(abs(t) / math.sqrt(dof))
    odd = dof % 2
    term, terms = math.cos(angle) ** odd, []
    for power in range(odd, dof - 1, 2):
        terms.append(term)
        term *= math.cos(angle) ** 2 * (power + 1) / (power + 2)
    series = math.sin(angle) * math.fsum(terms)
    return 1 - (2 / math.pi * (angle + series) if odd else series)


def t_test(false_group: list[float], true_group: list[float]) -> dict:
    result = dict.fromkeys(
        ("variance_ratio", "t_statistic", "degrees_of_freedom", "p_value")
    )
    for label, values in (("false", false_group), ("true", true_group)):
        result[f"n_{label}"] = len(values)
        result[f"mean_{label}"] = float(np.mean(values)) if values else None
        result[f"variance_{label}"] = float(np.var(values)) if values else None
    if true_group and result["variance_false"]:
        result["variance_ratio"] = result["variance_true"] / result["variance_false"]
    if false_group and true_group and (dof := len(false_group) + len(true_group) - 2):
        pooled_var = (
            sum(len(values) * np.var(values) for values in (false_group, true_group))
            / dof
        )
        result["degrees_of_freedom"] = dof
        if pooled_var:
            t = (result["mean_false"] - result["mean_true"]) / math.sqrt(
                pooled_var * (1 / len(false_group) + 1 / len(true_group))
            )
            result |= {"t_statistic": t, "p_value": student_p_value(t, dof)}
    return result


def shapiro_wilk(values: list[float]) -> dict:
    n = len(values)
    if n < 3 or min(values) == max(values):
        return {"n": n, "w": None, "p_value": None}
    scores = np.array(
        [NORMAL.inv_cdf((rank - 0.375) / (n + 0.25)) for rank in range(1, n + 1)]
    )
    weights = scores / np.linalg.norm(scores)
    if n > 3:
        weights[-1] += np.polyval(
            [-2.706056, 4.434685, -2.07119, -0.147981, 0.221157, 0], n**-0.5
        )
        weights[-2] += np.polyval(
            [-3.582633, 5.682633, -1.752461, -0.293762, 0.042981, 0], n**-0.5
        )
        n_tail = 2 if n > 5 else 1
        weights[:n_tail] = -weights[-n_tail:][::-1]
        middle = scores[n_tail:-n_tail]
        weights[n_tail:-n_tail] = (
            middle
            / np.linalg.norm(middle)
            * math.sqrt(1 - 2 * np.sum(weights[:n_tail] ** 2))
        )
    w = float((weights @ np.sort(values)) ** 2 / (n * np.var(values)))
    if n == 3:
        p_value = max(
            6 / math.pi * (math.asin(math.sqrt(w)) - math.asin(math.sqrt(0.75))), 0.0
        )
    elif n <= 11:
        dist = NormalDist(
            np.polyval([-6.714e-4, 0.025054, -0.39978, 0.544], n),
            math.exp(np.polyval([-0.0020322, 0.062767, -0.77857, 1.3822], n)),
        )
        p_value = 1 - dist.cdf(-math.log(0.459 * n - 2.273 - math.log(1 - w)))
    else:
        dist = NormalDist(
            np.polyval([0.0038915, -0.083751, -0.31082, -1.5861], math.log(n)),
            math.exp(np.polyval([0.0030302, -0.082676, -0.4803], math.log(n))),
        )
        p_value = 1 - dist.cdf(math.log(1 - w))
    return {"n": n, "w": w, "p_value": p_value if n <= 5000 else None}


def principal_components(
    features: pd.DataFrame,
) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """Compute PCA loadings (component by feature), explained variance ratios and scores using SVD."""
    imputed = features.dropna(axis="columns", how="all").sort_index(axis="columns")
    imputed = imputed.fillna(imputed.median())
    if not (imputed.nunique() > 1).any():
        return pd.DataFrame(), np.zeros(0), np.zeros((0, 2))
    z_scores = (imputed - imputed.mean()) / imputed.std(ddof=0)
    z_scores.loc[:, imputed.nunique() == 1] = 0.0
    _, singular_values, axes = np.linalg.svd(z_scores.to_numpy(), full_matrices=False)
    axes = np.array(
        [axis * np.sign(axis[np.argmax(np.abs(axis).round(9))]) for axis in axes[:6]]
    )
    ratios = singular_values**2 / np.sum(singular_values**2)
    return (
        pd.DataFrame(axes, columns=imputed.columns),
        ratios[:6],
        z_scores.to_numpy() @ axes.T,
    )
