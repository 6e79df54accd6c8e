"""Ready-to-run jobs.  Each takes ``(spark, tables_dir)``, reads the input
tables under ``tables_dir`` and returns the result DataFrame, unexecuted."""
