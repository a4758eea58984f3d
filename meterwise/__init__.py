"""Building telemetry on Spark: logger workbooks in, validated readings and rollups out."""
