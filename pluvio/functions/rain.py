"""Rain-derived features and the bands used by reports and scorers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rain feature profiles: (is_rainy threshold mm, rain_hours divisor,
# rain_hours cap or None, max_hourly_rn divisor).  'train' is how the
# training table was built, 'serve' how single scenarios are widened,
# 'regime' how regime weather is widened, 'seasonal' the seasonal fallback.
RAIN_PROFILES = {
    "train": (30.0, 3.0, None, 1.0),
    "serve": (15.0, 5.0, 24, 1.0),
    "regime": (10.0, 5.0, 24, 2.0),
    "seasonal": (30.0, 10.0, None, 1.0),
}


def rain_features(r: Column, profile: str) -> dict[str, Column]:
    """is_rainy, rain_hours (half-to-even rounding) and max_hourly_rn of daily rain ``r``."""
    threshold, divisor, cap, peak_divisor = RAIN_PROFILES[profile]
    hours = F.bround(r / F.lit(divisor), 0)
    if cap is not None:
        hours = F.least(hours, F.lit(float(cap)))
    return {
        "is_rainy": F.when(r.isNotNull(), (r >= threshold).cast("int")),
        "rain_hours": hours.cast("int"),
        "max_hourly_rn": F.least(r / F.lit(peak_divisor), F.lit(50.0)),
    }


def risk_level(score: Column) -> Column:
    """Levels 0-4 at <= 20, 40, 60, 80 and above; an edge belongs to the lower level."""
    return (
        F.when(score.isNull(), None)
        .when(score <= 20, 0).when(score <= 40, 1).when(score <= 60, 2)
        .when(score <= 80, 3).otherwise(4)
    )


# English names of the five risk levels, 0 to 4.
LEVEL_NAMES = ["very low", "low", "moderate", "high", "very high"]


# What to do at each risk level, 0 to 4, and the advice that goes with it.
LEVEL_ACTIONS = ["normal work", "watch", "prepare", "take measures", "respond now"]
LEVEL_ADVICE = [
    ["keep monitoring the weather", "check the forecast regularly"],
    ["watch the weather", "prepare precautions"],
    ["monitor rainfall", "inspect flood-prone areas"],
    ["inspect drainage", "restrict vehicles in low areas", "put response team on standby"],
    ["inspect drainage", "restrict vehicles in low areas", "put response team on standby"],
]


def level_action(level: Column) -> Column:
    return F.element_at(F.lit(LEVEL_ACTIONS), level + 1)


def level_advice(level: Column) -> Column:
    return F.element_at(F.array(*[F.lit(a) for a in LEVEL_ADVICE]), level + 1)


def level_name(level: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in LEVEL_NAMES]), level + 1)


def probability_band(p: Column) -> Column:
    """'low' < 0.2 <= 'medium' < 0.5 <= 'high' < 0.8 <= 'very high'."""
    return (
        F.when(p.isNull(), None).when(p < 0.2, "low").when(p < 0.5, "medium")
        .when(p < 0.8, "high").otherwise("very high")
    )
