"""kontoflow: ledger analytics and naive Bayes text classification on Spark.

The package reads raw bank statement exports, annotated bookings and
one-directory-per-class document corpora, and turns them into reports,
hashed TF-IDF features and naive Bayes models. Every operator is a function
from DataFrames to a DataFrame built from Spark's own expressions, so
Catalyst plans it and it scales with the cluster.

Sub-packages:

* ``functions``  column expressions (date, amount, token, hash parsing)
* ``sources``    readers and writers for the raw inputs
* ``operators``  table-level jobs: bookings, reports, features, models
* ``plans``      the named jobs, each taking ``(spark, folder)``
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
