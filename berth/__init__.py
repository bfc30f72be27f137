"""berth: passenger-manifest analytics and survival modelling on Apache Spark.

The library is organised by what each layer does:

* ``berth.sources``   -- table schemas, Parquet/CSV readers and writers, raw CSV line parsing,
                         and the shared storage area jobs write into.
* ``berth.functions`` -- column expressions (titles, bands, family size, missing-value tests).
* ``berth.operators`` -- reusable DataFrame operators: profiles, outcome rates, quantiles,
                         imputation, de-duplication, change-feed merging, encoding and models.
* ``berth.plans``     -- the passenger jobs and reports built from those operators; every
                         function there takes ``(spark, tables_dir)`` and returns a DataFrame.
* ``berth.streaming`` -- the same jobs kept current from streams with restartable progress.
"""

__version__ = "0.2.0"
