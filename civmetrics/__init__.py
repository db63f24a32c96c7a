"""civmetrics: country-indicator analytics on Spark.

The package turns raw indicator files (an education survey export, two wide
yearly indicator tables, a long homicide statistics file and a list of status
overrides) into a star schema and a reporting data mart, checks their quality,
fills gaps and runs the study's profiling, ranking, correlation, hypothesis-test
and regression reports, all as distributed DataFrame work.

Layout:

* ``sources``    - declared schemas, raw readers, CSV/JDBC/Parquet sinks and the
                   warehouse that replaces tables atomically.
* ``functions``  - Column expressions (keys, parsing, rounding, classification,
                   distribution functions).
* ``operators``  - reusable DataFrame operators (reshaping, joins, profiling,
                   imputation, statistics, regression, quality rules).
* ``plans``      - the study's jobs: star build, data mart, analysis frames and
                   every report, each runnable as ``fn(spark, source_dir)``.
* ``streaming``  - the incrementally maintained homicide fact.
"""

__version__ = "0.1.0"
