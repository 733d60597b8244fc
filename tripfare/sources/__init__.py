"""Schema-checked readers of the trip tables and the Parquet and CSV writers."""
