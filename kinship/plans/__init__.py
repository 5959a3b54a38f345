"""End-to-end jobs.  Each takes a SparkSession and the folder holding the
raw tables (``friend_lists``, ``profile_lines``, ``pair_requests``,
``score_lines``, ``friend_events`` as Parquet) and returns a DataFrame.
Most run nothing until the caller acts on the result; iterative jobs, learned
models and jobs that look for hubs run Spark jobs before they return."""
