"""Read-only reports. Each takes a SparkSession and an input folder, and returns a DataFrame."""
