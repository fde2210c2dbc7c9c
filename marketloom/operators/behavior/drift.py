"""Feature drift detection between two user populations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, get, lit, posexplode

from marketloom.functions.ranking import with_running_total
from marketloom.functions.rounding import round_scaled
from marketloom.functions.rules import first_match
from marketloom.operators.behavior.features import SCALED_FEATURES
from marketloom.workspace import materialize

# Conventional population stability index (PSI) levels and their inclusive lower bounds.
DRIFT_LEVELS = {"major": 0.25, "moderate": 0.1, "stable": 0.0}


def compute_feature_drift(
    baseline: DataFrame,
    current: DataFrame,
    features: Sequence[str] = SCALED_FEATURES,
    bins: int = 10,
) -> DataFrame:
    """Compute both means, the population stability index ``psi`` and a ``drift`` level per feature.

    Bins are exact quantiles of the baseline. Values equal to six decimal places are binned by their
    midrank, and nulls get a separate bin. A bin that is empty on one side is smoothed with a count
    of 0.5. If either population is empty, the PSI is null and the level is 'unknown'.

    Users are counted by value and then ranked over range partitions, so no feature has to fit in a
    single task.
    """
    values = posexplode(array(*(round_scaled(name, 6) for name in features)))
    baseline_values, current_values = (
        users.select(
            lit(is_later).alias("is_later"), values.alias("feature_no", "value")
        )
        for is_later, users in ((False, baseline), (True, current))
    )
    count_exprs = expr("count_if(not is_later) as earlier"), expr(
        "count_if(is_later) as later"
    )
    counts = materialize(
        baseline_values.union(current_values)
        .groupBy("feature_no", "value")
        .agg(*count_exprs)
    )
    sizes = (
        counts.filter("feature_no = 0").agg(F.sum("earlier"), F.sum("later")).first()
    )
    n_baseline, n_current = (size or 0 for size in sizes)

    # Every feature has ``n_baseline`` baseline users, so one running total can rank all features.
    cumulative_counts = with_running_total(
        counts, "below", "earlier", "feature_no", "value"
    )
    doubled_midrank = f"(2 * (below - feature_no * {n_baseline:d}L) + earlier)"
    quantile = f"least({bins:d} * {doubled_midrank} div {2 * max(n_baseline, 1):d}, {bins - 1:d})"
    bin_no = expr(f"if(value is null, -1, {quantile}) as bin_no")
    binned = cumulative_counts.groupBy("feature_no", bin_no).agg(
        expr(f"try_divide(greatest(sum(earlier), 0.5d), {n_baseline:d}) as p"),
        expr(f"try_divide(greatest(sum(later), 0.5d), {n_current:d}) as q"),
    )
    psi_df = binned.groupBy("feature_no").agg(expr("sum((q - p) * ln(q / p)) as psi"))
    mean_exprs = (
        f"try_divide(sum(value * {side}), sum(if(value is null, 0, {side}))) as {side}_mean"
        for side in ("earlier", "later")
    )
    level_rules = (
        (col("psi") >= threshold, level) for level, threshold in DRIFT_LEVELS.items()
    )
    return (
        counts.groupBy("feature_no")
        .agg(*map(expr, mean_exprs))
        .join(psi_df, "feature_no")
        .select(
            get(lit(list(features)), "feature_no").alias("feature"),
            "earlier_mean",
            "later_mean",
            "psi",
            first_match(level_rules, "unknown").alias("drift"),
        )
    )
