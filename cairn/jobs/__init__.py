"""Job entry points: each takes ``(spark, tables_dir)``, reads the input tables there
(``taxi_trips``, ``trip_deliveries``, ``zone_lookup``, ``ingest_runs`` as
``{tables_dir}/{name}.parquet``) and returns its result as a DataFrame."""
