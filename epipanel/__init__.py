"""epipanel: daily case-forecasting data work on Spark.

The library ingests and cleans notification, weather and attribute feeds,
joins them into an entity-by-day panel, derives window and calendar
features, trains and evaluates an MLlib random forest, and scores whole
tables of forecast requests.  Every step is a DataFrame plan, so Catalyst
prunes columns, pushes filters to the scan and picks join strategies.

Layout:
    functions/  column expressions (parsing, calendar, name cleaning)
    operators/  reusable DataFrame -> DataFrame operators (windows, splits,
                latest-version selection, bounded broadcast joins)
    sources/    table reads with declared schemas, CSV feed scans, sinks
    plans/      the domain plans: notifications, weather, attributes, panel,
                evaluation, model, requests
    jobs/       runnable jobs taking (spark, tables_dir), writing their
                tables into the session's workspace
    streaming/  Structured Streaming jobs and restartable incremental loads
"""

__version__ = "0.1.0"
