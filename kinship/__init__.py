"""Social-graph analytics on Spark.

Friend lists, user profiles, earlier score files and a friendship change feed
arrive as raw text lines.  This package parses them with the same lenient,
line-oriented rules the files were written for, keeps current tables of
lists and profiles, and answers questions about the graph (mutual friends,
reach, communities, ages of friends, ...) as plain DataFrame functions that
Spark's optimizer plans and distributes.

Layout:

* ``functions``  -- column expressions (text splitting/trimming, dates, ages)
* ``sources``    -- readers for the raw line tables and text files; sinks
* ``operators``  -- DataFrame -> DataFrame building blocks
* ``plans``      -- end-to-end jobs, one function per job, taking a folder
* ``streaming``  -- Structured Streaming versions of the incremental jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
