"""The per-user feature table for clustering."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from marketloom.operators.behavior.metrics import METRIC_PLACES, SENSITIVITY_LEVELS
from marketloom.workspace import materialize

# Categories encoded as binary preference columns.
FEATURE_CATEGORIES = ("electronics", "clothing", "home", "sports", "books")

SCALED_FEATURES = (*METRIC_PLACES, "engagement_score", "activity_intensity")


def build_unscaled_features(behavior: DataFrame) -> DataFrame:
    """Derive the features from ``user_behavior`` that need no population statistics."""
    return behavior.selectExpr(
        "user_id",
        *METRIC_PLACES,
        "size(preferred_categories) as num_preferred_categories",
        "size(peak_activity_hours) as num_peak_hours",
        *(
            f"int(array_contains(preferred_categories, '{category}')) as prefers_{category}"
            for category in FEATURE_CATEGORIES
        ),
        *(
            f"int(price_sensitivity = '{level}') as price_sensitivity_{level}"
            for level in SENSITIVITY_LEVELS
        ),
        "click_through_rate * 0.4d + conversion_rate * 0.6d as engagement_score",
        "search_frequency * avg_session_duration / 100 as activity_intensity",
    )


@dataclass(frozen=True)
class MinMaxScaler:
    """A scaler that stores the minimum and maximum of each column it was fitted on."""

    bounds: dict[str, tuple[float | None, float | None]]

    @classmethod
    def fit(cls, users: DataFrame, columns: Sequence[str]) -> MinMaxScaler:
        bounds = users.agg(
            *(expr(f"array(min({name}), max({name}))") for name in columns)
        ).first()
        return cls(dict(zip(columns, map(tuple, bounds))))

    def scaled(self, col_name: str) -> Column:
        """Scale a column so its fitted range maps to [0, 1], without clipping out-of-range values.

        Returns 0 for nulls, and for every row if the minimum equals the maximum.
        """
        low, high = self.bounds[col_name]
        value = lit(0.0) if low == high else (col(col_name) - low) / (high - low)
        return coalesce(value, lit(0.0))


def ml_features(behavior: DataFrame, scaler: MinMaxScaler | None = None) -> DataFrame:
    """Build the full feature table, fitting a scaler on the input unless ``scaler`` is given.

    Nulls are filled with 0 only after scaling, so they never lower a fitted minimum.
    """
    features = build_unscaled_features(behavior)
    if not scaler:
        features = materialize(features)
        scaler = MinMaxScaler.fit(features, SCALED_FEATURES)
    scaled_cols = {
        f"{name}_normalized": scaler.scaled(name) for name in SCALED_FEATURES
    }
    return features.withColumns(scaled_cols).fillna(0)
