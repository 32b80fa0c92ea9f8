"""Ready-to-run jobs.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds the review tables as Parquet
(``reviews``, ``categories``, ``marketplaces``), and returns a lazy DataFrame. Jobs whose
purpose includes writing files (the CSV sink, the preprocessing job) write under the session's
shared folder (``spark.checkpoint.dir``) and return what they wrote, read back.
"""
