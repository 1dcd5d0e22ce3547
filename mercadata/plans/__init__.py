"""The table jobs: bronze snapshot, silver cleaning, gold star schema, analytics, data quality,
the delay model and the daily refresh that chains them."""
