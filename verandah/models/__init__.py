"""Statistical models of prices, outcomes and postcodes."""
