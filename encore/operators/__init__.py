"""DataFrame -> DataFrame operators. Each works on batch and, where it makes sense, streaming
DataFrames, and uses Spark's built-in functions so Catalyst can push filters and prune columns."""
