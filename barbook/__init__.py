"""barbook: a Spark-native daily price report for intraday exchange bars.

The package turns one-minute price bars, delivered as CSV objects in
date-named folders, into a daily report per instrument, publishes that report
as Parquet and CSV, and fits two price models on it: a degree-2 polynomial
least-squares regression and a two-layer recurrent sequence model.

Every step is a plain function from DataFrames to a DataFrame, so steps compose
into one lazy Spark plan:

- ``barbook.sources``   reading bars, CSV delivery objects and bucket listings
- ``barbook.functions`` column expressions shared by the operators
- ``barbook.operators`` roll-ups, report rules, quality checks, ordering,
  windows and the two models
- ``barbook.plans``     whole jobs from a table folder to a result
- ``barbook.streaming`` the same ingest and report as Structured Streaming jobs
"""

__version__ = "0.1.0"
