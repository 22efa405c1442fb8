"""Customer churn and retention analytics on Spark.

The package turns a raw customer export into a clean silver table, profiles and
tests it, prepares model features, trains and compares classifiers, and scores
and explains every customer, all as DataFrame jobs that Catalyst plans.

Subpackages:

* ``sources``   -- reading the tables with declared schemas, writing outputs.
* ``functions`` -- column expressions (missing values, display text, statistics).
* ``operators`` -- DataFrame-to-DataFrame building blocks.
* ``plans``     -- named jobs of (spark, tables_dir) that read the tables and
  compose operators.
* ``streaming`` -- Structured Streaming jobs over scoring requests.
"""

__version__ = "0.1.0"
