"""dealerlake: ERP sales and finance extracts to typed entities and partner feeds, on Spark.

Subpackages: ``functions`` (column expressions: cleaning, rules, Gold
formats), ``sources`` (landed-table schemas, Parquet/CSV/JSON/JDBC I/O),
``operators`` (table operators: keyed dedup, lookups, profiling, validation,
batching, delivery), ``plans`` (the Bronze, Silver, Gold, view, refresh and
audit layers) and ``streaming`` (restartable file-stream loads).  Runnable
jobs taking ``(spark, landing_folder)`` are in :mod:`dealerlake.jobs`.
"""
