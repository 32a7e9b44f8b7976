"""Column expressions for the normal and Student's t distributions, accurate to about 15 digits."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numerator and denominator coefficients, lowest power first, of the three rational approximations in
# Wichura (1988), "Algorithm AS 241: The percentage points of the normal distribution".
_CENTRAL_COEFFICIENTS = (
    (
        3.387132872796366608,
        133.14166789178437745,
        1971.5909503065514427,
        13731.693765509461125,
        45921.953931549871457,
        67265.770927008700853,
        33430.575583588128105,
        2509.0809287301226727,
    ),
    (
        1.0,
        42.313330701600911252,
        687.1870074920579083,
        5394.1960214247511077,
        21213.794301586595867,
        39307.89580009271061,
        28729.085735721942674,
        5226.495278852854561,
    ),
)
_NEAR_TAIL_COEFFICIENTS = (
    (
        1.42343711074968357734,
        4.6303378461565452959,
        5.7694972214606914055,
        3.64784832476320460504,
        1.27045825245236838258,
        0.24178072517745061177,
        0.0227238449892691845833,
        7.7454501427834140764e-4,
    ),
    (
        1.0,
        2.05319162663775882187,
        1.6763848301838038494,
        0.68976733498510000455,
        0.14810397642748007459,
        0.0151986665636164571966,
        5.475938084995344946e-4,
        1.05075007164441684324e-9,
    ),
)
_FAR_TAIL_COEFFICIENTS = (
    (
        6.6579046435011037772,
        5.4637849111641143699,
        1.7848265399172913358,
        0.29656057182850489123,
        0.026532189526576123093,
        0.0012426609473880784386,
        2.71155556874348757815e-5,
        2.01033439929228813265e-7,
    ),
    (
        1.0,
        0.59983220655588793769,
        0.13692988092273580531,
        0.0148753612908506148525,
        7.868691311456132591e-4,
        1.8463183175100546818e-5,
        1.4215117583164458887e-7,
        2.04426310338993978564e-15,
    ),
)

_INTEGRATION_STEP = 0.1
_INTEGRATION_STEPS_PER_SIDE = 400


def _evaluate_polynomial(x: Column, coefficients: Sequence[float]) -> Column:
    return F.aggregate(
        F.lit(list(coefficients[::-1])),
        F.lit(0.0),
        lambda acc, coefficient: acc * x + coefficient,
    )


def _evaluate_rational(
    x: Column, coefficients: tuple[Sequence[float], Sequence[float]]
) -> Column:
    numerator, denominator = coefficients
    return _evaluate_polynomial(x, numerator) / _evaluate_polynomial(x, denominator)


def normal_quantile(probability: Column) -> Column:
    """Return the standard normal quantile (inverse CDF) for 0 < probability < 1."""
    offset = probability - 0.5
    r = F.sqrt(-F.log(F.least(probability, 1 - probability)))
    tail_quantile = F.when(
        r <= 5, _evaluate_rational(r - 1.6, _NEAR_TAIL_COEFFICIENTS)
    ).otherwise(_evaluate_rational(r - 5, _FAR_TAIL_COEFFICIENTS))
    central_quantile = offset * _evaluate_rational(
        0.180625 - offset * offset, _CENTRAL_COEFFICIENTS
    )
    return F.when(F.abs(offset) <= 0.425, central_quantile).otherwise(
        F.signum(offset) * tail_quantile
    )


def _two_sided_tail(
    statistic: Column, radial_survival: Callable[[Column], Column]
) -> Column:
    """Compute P(|X| > |statistic|) from the survival function of the bivariate distribution's squared radius.

    Uses the polar form of Craig (1991) with cot(angle) = exp(u). The integrand is smooth and decays
    exponentially, so the trapezoidal rule reaches machine precision even for very small tail probabilities.
    """

    def add_term(acc: Column, step: Column) -> Column:
        u = step * _INTEGRATION_STEP
        return acc + radial_survival(
            statistic * statistic * (1 + F.exp(2 * u))
        ) / F.cosh(u)

    steps = F.sequence(
        F.lit(-_INTEGRATION_STEPS_PER_SIDE), F.lit(_INTEGRATION_STEPS_PER_SIDE)
    )
    integral = F.aggregate(steps, F.lit(0.0), add_term) * (_INTEGRATION_STEP / math.pi)
    return F.when(statistic.isNotNull(), F.least(integral, F.lit(1.0)))


def student_t_p_value(t: Column, degrees_of_freedom: Column) -> Column:
    """Return the two-sided p-value of a t statistic."""
    return _two_sided_tail(
        t,
        lambda radius_sq: F.exp(
            -degrees_of_freedom / 2 * F.log1p(radius_sq / degrees_of_freedom)
        ),
    )


def normal_upper_tail(z: Column) -> Column:
    """Return the standard normal survival function, P(Z > z)."""
    tail_probability = _two_sided_tail(z, lambda radius_sq: F.exp(-radius_sq / 2)) / 2
    return F.when(z >= 0, tail_probability).otherwise(1 - tail_probability)
