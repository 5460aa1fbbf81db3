"""Column expression helpers. All compile to built-in Spark expressions; none uses a Python UDF."""
