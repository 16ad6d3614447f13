"""Ready-to-run jobs.  Each takes ``(spark, source_dir)``, where ``source_dir`` holds the
input tables as ``<name>.parquet``, and returns the job's result as a DataFrame.  Jobs
that write keep their state under the cluster's shared folder (``spark.checkpoint.dir``).
"""
