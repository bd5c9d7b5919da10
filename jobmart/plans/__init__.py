"""End-to-end jobs. Each takes a SparkSession and the folder holding the lake's
input tables, reads what it needs with declared schemas and returns a DataFrame."""
