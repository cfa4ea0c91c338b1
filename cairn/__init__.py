"""cairn: layered, repeatable analytics over files that arrive over time, on Spark.

Raw trip files are loaded once into a bronze layer with lineage and stable row
fingerprints, standardised and validated in silver, and aggregated into monthly
origin/destination metrics in gold, with data-quality counts beside them. Every
step is a DataFrame transformation built from Spark built-ins, so Catalyst can
push filters into the scans, prune columns and pick join strategies.

Sub-packages:
  functions  Column-level expressions: fingerprints, time columns, exact money sums.
  sources    Table, file and queue readers and writers.
  operators  Reusable DataFrame operators: deduplication, merges, lookups, sketches,
             quantiles, graph ranking, regression and clustering.
  plans      The trip pipeline: bronze, silver, gold, quality and reports.
  streaming  Structured Streaming versions of the load and refresh.
  jobs       Entry points taking (spark, tables_dir) that read the input tables.
"""

__version__ = "0.1.0"
