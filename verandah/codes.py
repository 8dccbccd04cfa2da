"""Reference data for the listings and census feeds."""

from typing import NamedTuple

# Outcome codes of listings that did not sell. Every other non-null code counts as a sale.
UNSOLD_RESULTS = ("AUWD", "AUVB", "PTSW", "PTLA", "AUPI", "AUHB")

# The cities for which sale results may be requested.
KNOWN_CITIES = ("Sydney", "Melbourne", "Adelaide")

# Keyed by census state name. The Northern Territory is reported under OTHER_STATE.
STATE_ABBREVIATIONS = {
    "New South Wales": "NSW",
    "Victoria": "VIC",
    "Tasmania": "TAS",
    "Australian Capital Territory": "ACT",
    "South Australia": "SA",
    "Western Australia": "WA",
    "Queensland": "QLD",
}
OTHER_STATE = "OTH"


class Metric(NamedTuple):
    """A census metric's landing folder, bronze and silver tables, and column in wide reports."""

    name: str
    bronze_table: str
    silver_table: str
    column: str

    @property
    def key(self) -> str:
        """Name of the row hash column in the bronze table."""
        return f"{self.bronze_table}_key"


# The five census metrics stored in the warehouse.
AGE = Metric("med_age_persons", "med_age", "median_age", "median_age")
INCOME = Metric(
    "med_ttl_fam_income_weekly", "med_income", "median_income", "median_income"
)
MORTGAGE = Metric(
    "med_mortgage_repymt_mthly", "mortgage_pymt", "mortgage_payment", "mortgage_payment"
)
RENT = Metric("med_rent_weekly", "rent_pymt", "rent_payment", "rent_payment")
HOUSEHOLDS = Metric("count_households", "hhld_size", "household_size", "households")

MEDIAN_METRICS = (AGE, INCOME, MORTGAGE, RENT)
METRICS = (*MEDIAN_METRICS, HOUSEHOLDS)
