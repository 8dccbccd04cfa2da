"""Ridge and logistic regression on categorical and numeric features, with a coefficient table.

Every category has its own coefficient. Categories are trimmed and lowercased, null is treated as
a category, and an unseen category contributes nothing to the prediction.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verandah.models.equations import INTERCEPT, solve_least_squares, term
from verandah.operators.joins import enrich
from verandah.session import get_shuffle_partitions
from verandah.sources.scratch import materialize

PROPERTY_FEATURES = ("property_type", "bedrooms", "bathrooms", "carspaces")
# Newton's method stops once no log-odds changes by more than this, leaving about its square as error.
LOG_ODDS_TOLERANCE = 1e-3

_MAX_ITERATIONS = 200


@dataclass(frozen=True)
class LinearModel:
    """A fitted model: the feature expression (`terms`) and the coefficient table (`effects`)."""

    terms: Column
    effects: DataFrame

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `prediction` to distinct rows. It is null only if there were no training rows."""
        joined = enrich(df.select("*", F.inline(self.terms)), self.effects, ["term"])
        return joined.groupBy(*df.columns).agg(
            F.expr("sum(value * effect) AS prediction")
        )


def fit_ridge(
    train_df: DataFrame,
    categorical_cols: Sequence[str],
    numeric_features: Mapping[str, Column],
    shrinkage: float,
) -> LinearModel:
    """Fit a ridge regression to the `label` column. Null numeric features are treated as 0.

    `shrinkage` is the L2 penalty on the coefficients: roughly, the number of average
    pseudo-observations added to each category.
    """
    terms = _build_terms(categorical_cols, numeric_features)
    label = F.col("label").cast("double")
    weight = F.lit(1.0).alias("weight")
    examples = train_df.select(terms.alias("terms"), label, weight)
    return LinearModel(terms, solve_least_squares(examples, shrinkage))


def fit_logistic(
    train_df: DataFrame, categorical_cols: Sequence[str], penalty: float
) -> LinearModel:
    """Fit the log-odds of the boolean `label` by Newton's method. Both classes must be present.

    Minimises the log loss plus half of `penalty` times the sum of squared coefficients. Each
    iteration is a weighted ridge fit. Raises ArithmeticError if the fit does not converge.
    """
    terms = _build_terms(categorical_cols, {})
    counts = train_df.groupBy(*categorical_cols).agg(
        F.count("*").alias("trials"), F.count_if("label").alias("successes")
    )
    # Building the normal equations fans out each row, so even a small input needs all cores.
    cells = materialize(counts).repartition(
        get_shuffle_partitions(train_df.sparkSession), *categorical_cols
    )
    current = cells.withColumn("log_odds", F.lit(0.0))
    probability = 1 / (1 + F.exp(-F.col("log_odds")))
    weight = F.col("trials") * probability * (1 - probability)
    label = (
        F.col("log_odds")
        + (F.col("successes") - F.col("trials") * probability) / weight
    )
    for _ in range(_MAX_ITERATIONS):
        examples = current.withColumns(
            {"terms": terms, "label": label, "weight": weight}
        )
        model = LinearModel(terms, solve_least_squares(examples, penalty))
        predictions = materialize(model.predict(current))
        if predictions.filter(
            F.expr("abs(prediction - log_odds)") > LOG_ODDS_TOLERANCE
        ).isEmpty():
            return model
        current = predictions.drop("log_odds").withColumnRenamed(
            "prediction", "log_odds"
        )
    raise ArithmeticError("the logistic regression did not converge")


def _build_terms(
    categorical_cols: Sequence[str], numeric_features: Mapping[str, Column]
) -> Column:
    category_names = (
        F.expr(f"'{name}=' || coalesce(lower(trim({name})), '')")
        for name in categorical_cols
    )
    numeric_terms = (
        term(name, F.zeroifnull(value)) for name, value in numeric_features.items()
    )
    return F.array(term(INTERCEPT), *map(term, category_names), *numeric_terms)
