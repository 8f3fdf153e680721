"""Query plans over a folder of telemetry tables: each takes (spark, root) and returns a DataFrame."""
