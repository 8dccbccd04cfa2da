"""Schemas for the captured inputs and the warehouse tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from verandah.codes import MEDIAN_METRICS, METRICS

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
FLOAT = FloatType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampNTZType()


def build_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in fields.items()])


def camel_case(name: str) -> str:
    """Convert a field name to the camelCase used by the listing service and legacy silver schema."""
    first, *rest = name.split("_")
    return first + "".join(word.capitalize() for word in rest)


_PROPERTY_FIELDS = {
    "id": LONG,
    "property_details_url": TEXT,
    "result": TEXT,
    "price": LONG,
    "property_type": TEXT,
    "bedrooms": LONG,
    "bathrooms": LONG,
    "carspaces": LONG,
}
_ADDRESS_FIELDS = {
    "unit_number": TEXT,
    "street_number": TEXT,
    "street_name": TEXT,
    "street_type": TEXT,
    "suburb": TEXT,
    "state": TEXT,
    "postcode": TEXT,
}
COORDINATE_FIELDS = {"latitude": DOUBLE, "longitude": DOUBLE}
_AGENCY_FIELDS = {
    "agency_id": TEXT,
    "agency_name": TEXT,
    "agency_profile_page_url": TEXT,
    "agent": TEXT,
}
_WEEK_FIELDS = {"week_of_year": INT, "week_start": DATE}
_FETCH_FIELDS = {"city": TEXT, "execution_time": TIME}

LISTING_FIELDS = _PROPERTY_FIELDS | _ADDRESS_FIELDS | COORDINATE_FIELDS | _AGENCY_FIELDS
_SILVER_FIELDS = LISTING_FIELDS | {"agency_id": LONG}

CAPTURES = {
    "listing_feed": build_schema(
        record_id=LONG,
        landed_at=TIME,
        **_FETCH_FIELDS,
        **_PROPERTY_FIELDS,
        **_ADDRESS_FIELDS,
        geo_location=build_schema(**COORDINATE_FIELDS),
        **_AGENCY_FIELDS,
    ),
    "listing_archive": build_schema(
        record_id=LONG,
        landed_at=TIME,
        **_FETCH_FIELDS,
        property_details_url=TEXT,
        result=TEXT,
        price=LONG,
        property_type=TEXT,
        state=TEXT,
        postcode=TEXT,
    ),
    "listing_store": build_schema(record_id=LONG, **_FETCH_FIELDS, **_SILVER_FIELDS),
    "listing_lines": build_schema(line_id=LONG, file_path=TEXT, line=TEXT),
    "listing_responses": build_schema(
        response_id=LONG, city=TEXT, fetched_at=TIME, body=TEXT
    ),
    "census_responses": build_schema(
        response_id=LONG, metric=TEXT, fetched_at=TIME, body=TEXT
    ),
    "census_landing": build_schema(file_path=TEXT, metric=TEXT, line=TEXT),
}

# Both listing tables retain `record_id` after deduplication as a tie-breaker for later loads.
BRONZE_LISTINGS = build_schema(
    identifier=TEXT, **LISTING_FIELDS, **_FETCH_FIELDS, record_id=LONG, **_WEEK_FIELDS
)
SILVER_LISTINGS = build_schema(
    identifier=TEXT, **_SILVER_FIELDS, **_FETCH_FIELDS, record_id=LONG, **_WEEK_FIELDS
)

LEGACY_SILVER_LISTINGS = build_schema(
    identifier=TEXT,
    **{camel_case(name): dtype for name, dtype in _SILVER_FIELDS.items()},
    city=TEXT,
    execution_time=TEXT,
    week_of_year=INT,
)
# Maps payload fields that are not declared in any schema to their values as JSON strings.
UNDECLARED_FIELD = StructField("undeclared", MapType(TEXT, TEXT))

SLIM_LISTINGS = build_schema(
    listing_sk=TEXT,
    id=TEXT,
    property_details_url=TEXT,
    property_type=TEXT,
    result=TEXT,
    listing_week_ending=DATE,
    **_ADDRESS_FIELDS,
    price=INT,
    latitude=FLOAT,
    longitude=FLOAT,
    insert_datetime=TimestampType(),
)

_OBSERVATION_FIELDS = {"metric": TEXT, "state": TEXT, "postcode": TEXT, "value": LONG}
BRONZE = {
    "sales_listings": BRONZE_LISTINGS,
    **{
        metric.bronze_table: build_schema(**{metric.key: TEXT}, **_OBSERVATION_FIELDS)
        for metric in METRICS
    },
}

_LOCATION_FIELDS = {"state": TEXT, "state_abbr": TEXT, "postcode": TEXT}
SILVER = {
    "sales_listings": SILVER_LISTINGS,
    **{
        metric.silver_table: build_schema(
            **_LOCATION_FIELDS, **{metric.silver_table: LONG}
        )
        for metric in METRICS
    },
    "census_combined": build_schema(
        **_LOCATION_FIELDS, **{metric.column: LONG for metric in MEDIAN_METRICS}
    ),
}

GOLD = {
    "listing_count": build_schema(state=TEXT, postcode=TEXT, listing_count=LONG),
    "agencies": build_schema(
        agency_name=TEXT, agency_profile_page_url=TEXT, state=TEXT, property_count=LONG
    ),
    "status_results": build_schema(
        state=TEXT, postcode=TEXT, suburb=TEXT, result=TEXT, count=LONG
    ),
    "average_price": build_schema(
        state=TEXT, suburb=TEXT, property_type=TEXT, average_price=DOUBLE, count=LONG
    ),
    "property_performance": build_schema(
        state=TEXT,
        property_type=TEXT,
        bedrooms=LONG,
        average_price=DOUBLE,
        std_price=DOUBLE,
        count=LONG,
    ),
    "property_details": build_schema(
        property_id=LONG,
        property_type=TEXT,
        bedroom=LONG,
        bathroom=LONG,
        carspaces=LONG,
        street_number=TEXT,
        unit_number=TEXT,
        street_type=TEXT,
        suburb=TEXT,
        city=TEXT,
        postcode=TEXT,
        state=TEXT,
        **COORDINATE_FIELDS,
        result=TEXT,
        listing_url=TEXT,
        medican_rent_payment=LONG,  # Downstream reports depend on this misspelling.
        median_mortgage_payment=LONG,
        median_income=LONG,
        median_age=LONG,
    ),
}

WAREHOUSE = {"bronze": BRONZE, "silver": SILVER, "gold": GOLD}
