"""quarry: batch analytics and machine learning on tables, written for Spark.

The package is a set of functions that take and return Spark DataFrames:

- ``sources``: reading tables, CSV and LIBSVM text, and turning stored
  vector structs into Spark ML vectors.
- ``functions``: column expressions (parity, primality, palindromes,
  recoding, guarded ratios and correlations).
- ``operators``: table operators built from those expressions (latest row
  per key, missing-value handling, profiles, running-sum tests, merges,
  dense id indexing).
- ``models``: feature preparation, regression, tuning, classification,
  clustering, principal components and recommendation on Spark ML.
- ``plans``: the named jobs over the project's tables, one function of
  ``(spark, data_dir)`` per job.
- ``streaming``: Structured Streaming versions of the ingest and rollup jobs.

``python -m quarry <module>.<job> <data_dir> <output>`` runs one job from
the command line (``--explain`` prints its plan instead).

Every job keeps its rows on the executors; only model-sized results (a
coefficient vector, k centres, a d x d covariance) reach the driver.
"""

__all__ = ["functions", "models", "operators", "plans", "sources", "streaming"]
