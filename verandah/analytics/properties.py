"""Entity resolution and repeat sales for physical properties across listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verandah.listings.history import RECORD_ORDER, URL, address
from verandah.operators.components import find_linked_groups
from verandah.operators.joins import enrich
from verandah.operators.sequences import with_window_measures, previous_value
from verandah.operators.shaping import require_not_null
from verandah.sources.scratch import materialize


def repeat_sales(sales: DataFrame) -> DataFrame:
    """Pair each sale with the previous sale at the same address and compute the price ratio."""
    with_address = sales.select(address().alias("address"), *RECORD_ORDER, URL, "price")
    valid_sales = materialize(require_not_null(with_address, "address"))
    previous = previous_value(F.struct(URL, "execution_time", "price"))
    paired = with_window_measures(
        valid_sales, ["address"], RECORD_ORDER, before=previous
    )
    return require_not_null(paired, "before").selectExpr(
        URL,
        "date(execution_time) AS sale_date",
        "price",
        f"before.{URL} AS previous_url",
        "date(before.execution_time) AS previous_date",
        "before.price AS previous_price",
        "datediff(execution_time, before.execution_time) AS days_held",
        "price / before.price AS price_ratio",
    )


def resolve_property_identity(records: DataFrame) -> DataFrame:
    """Group URLs into properties as connected components over shared listing ids and addresses.

    An address correction changes the URL but keeps the id, while a resale changes the id but keeps
    the address. The lowest URL in each component becomes its `property_key`.
    """
    observations = require_not_null(records, URL)
    identifiers = observations.select(URL, "id", address().alias("address")).distinct()
    link_keys = F.array(F.col("id").cast("string"), F.to_json("address"))
    edges = materialize(identifiers.select(URL, F.explode(link_keys).alias("link")))
    components = find_linked_groups(require_not_null(edges, "link"), URL, "link")

    sizes = components.groupBy("root").agg((F.count("*") + 1).alias("url_count"))
    members = enrich(components, sizes, ["root"]).unionByName(
        sizes.withColumn(URL, F.col("root"))
    )
    return (
        edges.select(URL)
        .distinct()
        .join(members, URL, "left")
        .selectExpr(URL, f"coalesce(root, {URL}) AS property_key", "url_count")
        .fillna({"url_count": 1})
    )
