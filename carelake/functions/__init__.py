"""Column expression helpers. These do not read data or trigger Spark jobs."""
