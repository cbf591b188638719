"""End-to-end jobs.  Each public job function takes ``(spark, root)``."""
