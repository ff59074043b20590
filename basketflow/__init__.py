"""basketflow: turn café till exports into an analytics-ready star schema on Spark.

The package is organised by what each part does:

* ``functions``  - pure ``Column -> Column`` expressions (parsing, hashing, cleaning).
* ``sources``    - readers and writers: till tables, raw CSV text, warehouse tables, JDBC.
* ``operators``  - ``DataFrame -> DataFrame`` steps: transform, quality checks, the insert-only load.
* ``plans``      - named jobs of ``(spark, tables_dir)`` that read the tables and return a result.
* ``streaming``  - Structured Streaming versions of the transform and the load.
"""

__version__ = "0.1.0"
