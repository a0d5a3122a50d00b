"""Jobs that audit the data quality of the source topics."""
