"""End-to-end jobs taking (spark, base_dir) and returning a DataFrame, each with the SQL it is checked against."""
