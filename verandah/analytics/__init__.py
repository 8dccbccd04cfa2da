"""Market reports built from listings, sales and census data."""
