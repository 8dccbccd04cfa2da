"""Estimate each agency's price premium, controlling for postcode price levels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verandah.functions.text import non_blank
from verandah.models.equations import solve_least_squares, term
from verandah.operators.shaping import require_not_null
from verandah.sources.scratch import materialize


def estimate_agency_premiums(sales: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Return each agency's `sale_count` and `premium`, its multiplicative effect on price.

    Centred log prices are modelled with one effect per agency and one per postcode. The fit
    minimises the squared error plus `penalty` times the sum of squared effects.
    """
    normalized = sales.withColumn("agency_name", F.upper(non_blank("agency_name")))
    agency = F.expr("'agency ' || agency_name")
    postcode = F.expr("'postcode ' || postcode")
    # Pre-aggregate by agency and postcode: count-weighted means give the same fit as individual sales.
    aggregated = materialize(
        require_not_null(normalized, "agency_name", "postcode")
        .groupBy("agency_name", "postcode")
        .agg(F.count("*").alias("weight"), F.avg(F.log("price")).alias("log_price"))
    )
    agencies = aggregated.groupBy("agency_name").agg(
        F.sum("weight").alias("sale_count")
    )
    mean_log_price = aggregated.selectExpr(
        "sum(weight * log_price) / sum(weight)"
    ).first()[0]
    examples = aggregated.select(
        F.array(term(agency), term(postcode)).alias("terms"),
        (F.col("log_price") - mean_log_price).alias("label"),
        "weight",
    )
    effects = agencies.join(
        solve_least_squares(examples, penalty), agency == F.col("term")
    )
    return effects.select(*agencies.columns, F.exp("effect").alias("premium"))
