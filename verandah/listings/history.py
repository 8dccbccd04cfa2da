"""Weekly history and sales, the two base datasets derived from the feed.

The service publishes a result for up to a week, so the same listing reappears on every fetch.
Deduplication keeps the most recently fetched record, breaking ties by the highest id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verandah.codes import UNSOLD_RESULTS
from verandah.functions.dates import period_start
from verandah.functions.keys import composite_key
from verandah.functions.text import digits_to_long, folded
from verandah.operators.ranking import dedup_by_key
from verandah.operators.shaping import exclude_codes, require_not_null

URL = "property_details_url"
HISTORY_KEY = (URL, "result", "week_start")
RECORD_ORDER = ("execution_time", "record_id")


def is_sold() -> Column:
    """Check whether `result` indicates a sale; null if `result` is null."""
    return ~F.col("result").isin(*UNSOLD_RESULTS)


def address() -> Column:
    """Build a trimmed, lowercase address struct; null if any part except the unit is blank."""
    required = ("postcode", "street_name", "street_number")
    parts = [
        F.coalesce(folded(name), F.lit("")).alias(name)
        for name in (*required, "unit_number")
    ]
    is_complete = F.expr(" AND ".join(f"trim({name}) <> ''" for name in required))
    return F.when(is_complete, F.struct(*parts))


def with_week(records: DataFrame) -> DataFrame:
    """Add the ISO week number and week start date (Monday) of the fetch time."""
    return records.withColumns(
        {
            "week_of_year": F.weekofyear("execution_time"),
            "week_start": period_start("execution_time", "week"),
        }
    )


def with_identifier(records: DataFrame) -> DataFrame:
    """Add `identifier`, a composite key of URL and result that is null if either is null."""
    return records.withColumn("identifier", composite_key(URL, "result"))


def weekly_history(records: DataFrame, period_col: str = "week_start") -> DataFrame:
    """Return the latest record per URL, result and week, ignoring records with a null postcode.

    Using `week_of_year` as `period_col` groups the same week number across different years.
    """
    # Records from the same response share its id, so the highest element index breaks ties.
    order_cols = [
        name for name in (*RECORD_ORDER, "element_index") if name in records.columns
    ]
    valid_records = with_week(require_not_null(records, "postcode"))
    return with_identifier(
        dedup_by_key(valid_records, [URL, "result", period_col], order_cols)
    )


def with_numeric_agency(listings: DataFrame) -> DataFrame:
    """Cast `agency_id` to a long to match the silver schema; ids such as `n/a` become null."""
    return listings.withColumn("agency_id", digits_to_long(F.col("agency_id")))


def filter_priced_results(listings: DataFrame) -> DataFrame:
    """Filter to the rows used by the price marts: sold, with a non-null price and state."""
    return require_not_null(
        exclude_codes(listings, "result", UNSOLD_RESULTS), "price", "state"
    )


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest record for each listing with a non-null URL."""
    return dedup_by_key(require_not_null(records, URL), [URL], RECORD_ORDER)


def sales(records: DataFrame) -> DataFrame:
    """Return each listing's latest record if it is a sale with a positive price."""
    return get_latest_records(records).filter(is_sold() & (F.col("price") > 0))


def with_last_disclosed_price(records: DataFrame) -> DataFrame:
    """Return each listing's latest record with its most recent positive price, if any."""
    latest_prices = get_latest_records(records.filter("price > 0")).select(URL, "price")
    return get_latest_records(records).drop("price").join(latest_prices, URL, "left")
