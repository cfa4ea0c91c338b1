"""The trip pipeline as DataFrame plans: bronze, silver, gold, quality and reports.

Each plan takes DataFrames and returns a DataFrame; only the job entry points
and the loaders in ``cairn.sources`` touch paths.
"""
