"""DataFrame-level operators composed from Spark DataFrame and SQL calls."""
