"""Shrunk rolling means for any keyed, ordered table, and a grid search over their two hyperparameters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from formbook.functions.text import null_if_not_finite
from formbook.operators.form import FormSettings, fit_priors, shrunk_mean
from formbook.operators.impute import fit_medians
from formbook.operators.sides import side_order, fill_missing_team_names
from formbook.operators.splits import is_train_split, split_by_time
from formbook.operators.windows import with_rolling_aggregates, with_window_columns
from formbook.runtime import materialize
from formbook.schema import TEST, VAL


def shrunk_series(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    window_size: int = 5,
    shrinkage: float = 5.0,
) -> DataFrame:
    """Add the rolling count, mean and shrunk mean of `value` over the preceding rows with the same `key`.

    Rows are sorted by `order`, ascending with nulls last. NaN and infinite values are treated as missing. Rows
    with a null key are not grouped: their count and mean are null, and they fall back to the prior.
    """
    settings = FormSettings(window_size, shrinkage, stats=(value,))
    count_col = settings.count(value)
    mean_col = settings.mean(value)
    # A materialized row ID breaks ties, so even a long run of identical rows can be split into slices.
    indexed_df = materialize(
        df.withColumns(
            {
                value: null_if_not_finite(F.col(value)),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    nulls_last_order = [
        sort_key for name in order for sort_key in (F.isnull(name), F.col(name))
    ]
    rolling_df = with_rolling_aggregates(
        indexed_df.filter(F.isnotnull(key)),
        [key],
        [*nulls_last_order, F.col("_serial")],
        window_size,
        {count_col: F.count(value), mean_col: F.avg(value)},
    )
    rolling_df = materialize(
        rolling_df.withColumn(count_col, F.col(count_col).cast("int"))
    )
    combined_df = rolling_df.unionByName(
        indexed_df.filter(F.isnull(key)), allowMissingColumns=True
    )
    prior_col = f"prior_{value}"
    estimate = F.when(F.isnull(key), F.coalesce(prior_col, F.lit(0.0))).otherwise(
        shrunk_mean(value, settings)
    )
    with_prior_df = fit_priors(rolling_df, settings).attach(combined_df)
    return with_prior_df.withColumn(settings.shrunk(value), estimate).drop(
        "_serial", prior_col
    )


def sweep_shrinkage(
    matches_df: DataFrame,
    stat: str = "xg",
    window_sizes: Sequence[int] = (3, 5, 10),
    weights: Sequence[int] = (0, 2, 5, 10),
) -> DataFrame:
    """Compute the RMSE of shrunk form against a side's next `stat` for each window size and shrinkage weight.

    Priors are fitted on the training split and errors are measured on the validation split. All window sizes
    share one sort, and all parameter combinations share one aggregation.
    """

    def build_rolling_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            f"{prefix}{size}": agg_fn(stat).over(window.rowsBetween(-size, -1))
            for size in window_sizes
            for prefix, agg_fn in (("m", F.avg), ("n", F.count))
        }

    sides_df = fill_missing_team_names(
        split_by_time(matches_df).filter(F.col("split") != TEST), ["split"]
    )
    sides_df = sides_df.select("match_id", "is_home", "team", "split", stat)
    rolling_df = with_window_columns(
        sides_df, ["team"], side_order(), max(window_sizes), build_rolling_columns
    )
    rolling_df = materialize(rolling_df.drop("match_id", "is_home", "team"))
    priors = fit_medians(
        rolling_df.filter(is_train_split()),
        [f"m{size}" for size in window_sizes],
        prefix="prior_",
    )

    rmse_exprs, trial_exprs = [], []
    for size in window_sizes:
        count = f"n{size}"
        mean = f"m{size}"
        prior = f"coalesce(prior_m{size}, 0)"
        for weight in weights:
            estimate = f"if({count} = 0, {prior}, ({count} * {mean} + {weight} * {prior}) / ({count} + {weight}))"
            trial_exprs.append(
                f"({size}, {weight}, {prior}, n_sides, errors[{len(rmse_exprs)}])"
            )
            rmse_exprs.append(f"sqrt(avg(pow({estimate} - {stat}, 2)))")
    validation_df = priors.attach(rolling_df.filter(F.col("split") == VAL))
    metrics_df = validation_df.selectExpr(
        f"count({stat}) AS n_sides", f"array({', '.join(rmse_exprs)}) AS errors"
    )
    return priors.attach(metrics_df).selectExpr(
        f"inline(array({', '.join(trial_exprs)})) AS (history_length, shrinkage, prior, n_sides, rmse)"
    )
