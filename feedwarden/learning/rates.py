"""Predict a loan's expected interest rate to catch data entry errors that fall within the contract's fixed limits."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.measures import nested_literal
from feedwarden.learning.stored import StoredModel
from feedwarden.operators.plan_hints import filter_without_pushdown
from feedwarden.sources.workspace import StagingArea

LOWEST_RATE, HIGHEST_RATE = 2.0, 25.0
RESIDUAL_THRESHOLD = 3.0

CATEGORICAL_FEATURES = (
    "processing_method",
    "fixed_or_variable",
    "revolver",
    "collateral",
)

# L2 penalty as a pseudo-count of loans. It stabilizes the fit while barely affecting even a year with few loans.
PRIOR_LOANS = 0.3


def is_usable_loan() -> Column:
    """Check whether a loan has a rate, an approval date and a positive amount."""
    return (
        F.isnotnull("interest_rate")
        & F.isnotnull("approval_date")
        & (F.col("gross_approval") > 0)
    )


def is_plausible_rate() -> Column:
    return F.col("interest_rate").between(LOWEST_RATE, HIGHEST_RATE)


@dataclass(frozen=True)
class RateModel(StoredModel):
    """Linear model: rate = approval year baseline + slope * log(amount) + categorical feature effects.

    It is fitted by ridge regression on one-hot encoded years and categories. `effects` holds the category coefficients.
    A year without training data uses the baseline of the nearest earlier year, and an unseen category has no effect.
    """

    first_year: int
    year_levels: list[float]
    amount_slope: float
    effects: dict[str, dict[str, float]]
    median: float

    @classmethod
    def train(cls, loans_df: DataFrame) -> RateModel:
        training_df = filter_without_pushdown(
            loans_df, is_usable_loan() & is_plausible_rate()
        )
        num_loans, median = training_df.agg(
            F.count("*"), F.percentile_approx("interest_rate", 0.5)
        ).first()
        if not num_loans:
            midpoint = (LOWEST_RATE + HIGHEST_RATE) / 2
            return cls(0, [midpoint], 0.0, {}, midpoint)

        # Pre-aggregate similar loans so that the regression fits on one weighted row per group, not one per loan.
        features = [
            F.year("approval_date").cast("string").alias("year"),
            *(_category_value(name).alias(name) for name in CATEGORICAL_FEATURES),
        ]
        loan_groups_df = training_df.groupBy(
            *features, F.round(_size() * 2).alias("size_class")
        ).agg(
            F.avg(_size()).alias("size"),
            F.avg("interest_rate").alias("label"),
            F.count("*").alias("loans"),
        )
        with StagingArea(loans_df.sparkSession, "kinds-of-loan") as staging:
            intercept, slope, effects = _fit_ridge_regression(
                staging.stage(loan_groups_df),
                ["year", *CATEGORICAL_FEATURES],
                PRIOR_LOANS / num_loans,
            )
        baseline_by_year = {
            int(year): intercept + effect
            for year, effect in effects.pop("year").items()
        }
        baselines = [baseline_by_year[min(baseline_by_year)]]
        for year in range(min(baseline_by_year) + 1, max(baseline_by_year) + 1):
            baselines.append(baseline_by_year.get(year, baselines[-1]))
        return cls(min(baseline_by_year), baselines, slope, effects, median)

    def score(self, loans_df: DataFrame) -> DataFrame:
        """Return `(row_id, interest_rate, expected_rate, suspicious)` for each usable loan."""
        year_index = _clamp(
            F.year("approval_date") - self.first_year, 0, len(self.year_levels) - 1
        )
        rate = (
            F.get(nested_literal(self.year_levels, "array<double>"), year_index)
            + self.amount_slope * _size()
        )
        for name, category_effects in self.effects.items():
            rate += F.coalesce(
                F.try_element_at(
                    nested_literal(category_effects, "map<string, double>"),
                    _category_value(name),
                ),
                F.lit(0.0),
            )
        expected_rate = _clamp(rate, LOWEST_RATE, HIGHEST_RATE).alias("expected_rate")
        rates_df = filter_without_pushdown(loans_df, is_usable_loan()).select(
            "row_id", "interest_rate", expected_rate
        )
        return rates_df.withColumn(
            "suspicious",
            F.abs(F.col("interest_rate") - F.col("expected_rate")) > RESIDUAL_THRESHOLD,
        )

    def errors(self, scored_df: DataFrame) -> dict[str, float | None]:
        """Compute the mean absolute error on plausible rates, for the model and for a training-median baseline."""
        rate = F.col("interest_rate")
        metrics_df = scored_df.filter(is_plausible_rate()).agg(
            F.count("*").alias("loans"),
            F.avg(F.abs(rate - F.col("expected_rate"))).alias("mean_error"),
            F.avg(F.abs(rate - self.median)).alias("mean_error_of_median"),
        )
        return metrics_df.first().asDict()


def _size() -> Column:
    return F.log1p("gross_approval")


def _category_value(name: str) -> Column:
    """Cast a categorical column to a string, prefixed so that it is never null or empty."""
    return F.concat_ws("", F.lit("="), F.col(name).cast("string"))


def _fit_ridge_regression(
    loan_groups_df: DataFrame, categorical_columns: list[str], reg_param: float
) -> tuple[float, float, dict[str, dict[str, float]]]:
    """Fit the regression and return the intercept, the slope of `size`, and each column's per-category coefficients."""
    index_columns, one_hot_columns = (
        [f"{name}_{suffix}" for name in categorical_columns]
        for suffix in ("number", "flags")
    )
    stages = [
        StringIndexer(
            inputCols=categorical_columns,
            outputCols=index_columns,
            stringOrderType="alphabetAsc",
            handleInvalid="keep",
        ),
        OneHotEncoder(inputCols=index_columns, outputCols=one_hot_columns),
        VectorAssembler(inputCols=["size", *one_hot_columns], outputCol="features"),
        LinearRegression(weightCol="loans", regParam=reg_param, standardization=False),
    ]
    indexer, _, _, model = Pipeline(stages=stages).fit(loan_groups_df).stages
    coefficients = iter(model.coefficients.toArray().tolist())
    slope = next(coefficients)
    effects = {
        name: dict(zip(categories, coefficients))
        for name, categories in zip(categorical_columns, indexer.labelsArray)
    }
    return model.intercept, slope, effects


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))
