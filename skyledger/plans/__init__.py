"""Named queries and jobs.  Each query is a function ``(spark, root)`` that
reads the raw tables under ``root`` and returns a DataFrame."""
