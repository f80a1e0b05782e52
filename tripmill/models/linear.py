"""Linear models fitted with MLlib and scored with native column expressions.

The training data is scanned once and pre-aggregated to one weighted row per combination of feature
values, so the size of MLlib's input does not grow with the row count. Scoring is then a few
array lookups per row, with no join and no vectors.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    get,
    lit,
    sort_array,
    zeroifnull,
)

from tripmill.errors import ModelError
from tripmill.functions.constants import constant_array
from tripmill.operators.materialize import checkpoint_with_metrics

# Strength of the ridge penalty that shrinks coefficients towards zero, as an equivalent number of rows.
PRIOR_ROWS = 2.0

# A fit that has not converged within this many iterations raises ModelError.
MAX_ITERATIONS = 1_000


def _lookup_by_category(category: Column, mapping: Mapping[int, float]) -> Column:
    """Look up a category value in ``mapping``, defaulting to 0. Uses a constant array for O(1) access."""
    entries = [mapping.get(value, 0) for value in range(max(mapping) + 1)]
    return zeroifnull(get(constant_array(entries, "double"), category))


@dataclass(frozen=True)
class Features:
    """Categorical and numeric feature expressions. Categories are small 0-based integers; no value may be null."""

    categories: Mapping[str, Column]
    numbers: Mapping[str, Column] = field(default_factory=dict)

    def named(self) -> list[Column]:
        """Return all feature expressions, aliased to their names."""
        return [
            value.alias(name)
            for name, value in {**self.categories, **self.numbers}.items()
        ]


@dataclass(frozen=True)
class LinearScore:
    """A linear model with an intercept, a coefficient per categorical value and a slope per numeric feature."""

    intercept: float
    effects: Mapping[str, Mapping[int, float]] = field(default_factory=dict)
    slopes: Mapping[str, float] = field(default_factory=dict)

    @classmethod
    def least_squares(
        cls, rows: DataFrame, features: Features, target: Column
    ) -> Self | None:
        """Fit a linear regression for ``target``. Returns ``None`` if ``rows`` is empty."""
        grouped = rows.groupBy(*features.named()).agg(
            avg(target).alias("label"), count("*").alias("weight")
        )
        return cls._fit(LinearRegression(), grouped, features)

    @classmethod
    def logistic(
        cls, rows: DataFrame, features: Features, outcome: Column
    ) -> Self | None:
        """Fit a logistic regression for the log-odds of ``outcome``. Returns ``None`` if ``rows`` is empty."""
        grouped = rows.groupBy(
            *features.named(), outcome.cast("double").alias("label")
        ).agg(count("*").alias("weight"))
        return cls._fit(LogisticRegression(family="binomial"), grouped, features)

    def apply(self, features: Features) -> Column:
        """Compute the linear score for each row. Category values not seen in training contribute 0."""
        score = lit(self.intercept)
        for name, effects in self.effects.items():
            score += _lookup_by_category(features.categories[name], effects)
        for name, slope in self.slopes.items():
            score += slope * features.numbers[name]
        return score

    @classmethod
    def _fit(
        cls,
        estimator: LinearRegression | LogisticRegression,
        grouped: DataFrame,
        features: Features,
    ) -> Self | None:
        distinct_values = {
            name: sort_array(collect_set(name)) for name in features.categories
        }
        grouped, metrics = checkpoint_with_metrics(
            grouped, rows=F.sum("weight"), **distinct_values
        )
        if not metrics["rows"]:
            return None
        # One-hot encode only the observed values, keeping least squares small enough to solve in one pass.
        for name in features.categories:
            value_to_index = {value: index for index, value in enumerate(metrics[name])}
            grouped = grouped.withColumn(
                name, _lookup_by_category(col(name), value_to_index)
            )

        one_hot_cols = [f"{name}_indicators" for name in features.categories]
        encoder = OneHotEncoder(
            inputCols=list(features.categories), outputCols=one_hot_cols, dropLast=False
        )
        assembler = VectorAssembler(
            inputCols=[*one_hot_cols, *features.numbers], outputCol="features"
        )
        estimator.setParams(
            weightCol="weight",
            regParam=PRIOR_ROWS / metrics["rows"],
            standardization=False,
            maxIter=MAX_ITERATIONS,
        )
        model = estimator.fit(
            assembler.transform(encoder.fit(grouped).transform(grouped))
        )
        if model.summary.totalIterations >= MAX_ITERATIONS:
            raise ModelError(
                f"the fit has not converged after {MAX_ITERATIONS} iterations"
            )

        coefficients = iter(model.coefficients.toArray().tolist())
        effects = {
            name: {value: next(coefficients) for value in metrics[name]}
            for name in features.categories
        }
        return cls(
            model.intercept,
            effects,
            dict(zip(features.numbers, coefficients, strict=True)),
        )
