"""Spark-native preparation of product-review tables for analytics and machine learning.

The package is organised by layer:

* ``functions`` - column expressions (text cleaning, dates, flags, split routing);
* ``sources`` - readers for review tables, CSV shards and the two JSON lookup layouts, and the CSV sink;
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (missing values, imputation, joins,
  features, profiles, deduplication, validation, sketches);
* ``plans`` - composite plans such as the full preprocessing job;
* ``streaming`` - Structured Streaming versions of the incremental jobs;
* ``ml`` - the helpfulness classifier on top of the preprocessed table;
* ``jobs`` - ready-to-run jobs taking ``(spark, data_dir)`` and returning a DataFrame.

Every operator builds a lazy plan out of built-in Spark expressions; none collects rows to the
driver or evaluates Python per row.
"""

__version__ = "0.1.0"
