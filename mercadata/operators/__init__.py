"""Table operators: ``DataFrame -> DataFrame`` steps composed from Spark's built-in operators."""
