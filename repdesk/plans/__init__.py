"""Business jobs. Each module holds DataFrame functions (inputs -> result),
a ``*_job(spark, base)`` wrapper that reads the raw tables under ``base``,
and, where the result can be stated in SQL, that SQL as a constant."""
