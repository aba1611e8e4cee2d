"""tidyledger: turn flat JSON billing exports into keyed, deduplicated, validated tables on Spark.

Layers:

* ``functions`` - column expressions (text cutting, name equality, serial dates, payment times).
* ``sources``   - raw export files in, typed rows out; stored Parquet tables in and out.
* ``operators`` - generic table operators: set difference, lookups, surrogate keys, checks.
* ``plans``     - the hospital billing model: staging, the seven loaders, validated loads, reports.
* ``streaming`` - the same ingest and load, run continuously over arriving export files.
* ``jobs``      - one function per job, taking ``(spark, tables_dir)`` and returning a DataFrame.
"""

__version__ = "0.1.0"
