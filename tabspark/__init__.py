"""tabspark: tabular analytics on Spark, from raw match, squad, marks, animal
and line-fit records to statistics, labels, trained classifiers, ranked
candidates and resolved knockout brackets.

Sub-packages:

* ``sources``   -- declared schemas and readers/writers (Parquet, CSV, JSON, stored HTML).
* ``functions`` -- column expressions (text cleanup, number parsing, grade bands).
* ``operators`` -- DataFrame -> DataFrame building blocks (versioning, team statistics,
  imputing, brackets, metrics, model preparation and fitting, line fits).
* ``plans``     -- the named jobs, each a function of ``(spark, tables_dir)``.
* ``streaming`` -- Structured Streaming versions of the ingest and report jobs.
"""

__version__ = "0.1.0"
