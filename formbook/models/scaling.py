"""Median imputation and standard scaling, fitted on training rows.

MLlib's Imputer uses an approximate lower median and its StandardScaler uses the sample standard deviation.
Neither can be fitted per group, so both steps are implemented as plain aggregations here.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.operators.impute import fill_nulls, fit_medians
from formbook.operators.lookup import Lookup

# A standard deviation this small, relative to the mean, is floating-point noise on a constant feature.
NOISE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Scaler:
    features: tuple[str, ...]
    medians: Lookup
    moments: Lookup

    @classmethod
    def fit(
        cls, train: DataFrame, features: Sequence[str], by: Sequence[str] = ()
    ) -> "Scaler":
        medians = fit_medians(train, features, by)
        moments = [f"avg({name}) AS mean_{name}" for name in features]
        moments += [
            f"if(stddev_pop({name}) > {NOISE_TOLERANCE} * (1 + abs(avg({name}))), stddev_pop({name}), 1) AS scale_{name}"
            for name in features
        ]
        imputed = fill_nulls(train, medians, default=0.0)
        return cls(
            tuple(features),
            medians,
            Lookup.compute(imputed.groupBy(*by).agg(*map(F.expr, moments)), by),
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Impute nulls, subtract the mean and divide by the population standard deviation (1 for constant features)."""
        scaled = {
            name: F.expr(f"({name} - mean_{name}) / scale_{name}")
            for name in self.features
        }
        temp_columns = [
            f"{moment}_{name}" for name in self.features for moment in ("mean", "scale")
        ]
        return (
            self.moments.attach(fill_nulls(df, self.medians, default=0.0))
            .withColumns(scaled)
            .drop(*temp_columns)
        )
