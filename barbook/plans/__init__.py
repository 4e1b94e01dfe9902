"""Whole jobs from a table folder to a result DataFrame.

Each public function takes ``(spark, folder)``: ``folder`` holds the input
tables as ``<name>.parquet``. Output files go to a fresh folder under the
session's shared checkpoint folder. Module constants ending in ``_SQL`` state
the same result in plain SQL over the same tables, for testing.
"""
