"""Online linear regression, updated one day at a time by stochastic gradient descent on the squared error."""

import math
from collections.abc import Sequence

WEIGHT_NAMES = ("w_trend", "w_sin", "w_cos", "w_weekend", "intercept")
INITIAL_WEIGHTS = (0.0,) * len(WEIGHT_NAMES)

DAYS_PER_YEAR = 365.25
# The rate on day i is INITIAL_LEARNING_RATE / (i + 1) ^ LEARNING_RATE_DECAY. The L2 penalty excludes the intercept.
INITIAL_LEARNING_RATE = 0.01
LEARNING_RATE_DECAY = 0.25
L2_PENALTY = 0.0001
MAX_ERROR = 1e12

# Sine, cosine and weekend indicator for each weekday. Features use no data-dependent scaling, because a changing
# scale would invalidate the weights learned so far.
_WEEKDAY_FEATURES = [
    (math.sin(math.tau * day / 7), math.cos(math.tau * day / 7), float(day >= 5))
    for day in range(7)
]


def predict_and_update(
    weights: Sequence[float], day_index: int, weekday: int, units: float
) -> tuple[float, list[float]]:
    """Predict one day, then apply an SGD step using its actual units. Return the prediction and the updated weights."""
    *coefficients, intercept = weights
    terms = list(
        zip(coefficients, (day_index / DAYS_PER_YEAR, *_WEEKDAY_FEATURES[weekday]))
    )
    prediction = sum(weight * feature for weight, feature in terms) + intercept
    learning_rate = INITIAL_LEARNING_RATE / (day_index + 1) ** LEARNING_RATE_DECAY
    step = learning_rate * max(-MAX_ERROR, min(units - prediction, MAX_ERROR))
    l2_shrinkage = 1 - L2_PENALTY * learning_rate
    return prediction, [
        *(l2_shrinkage * weight + step * feature for weight, feature in terms),
        intercept + step,
    ]
