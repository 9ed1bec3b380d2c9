"""Runnable jobs.  Each takes (spark, tables_dir), reads the feed tables from
``tables_dir``, writes its tables into a fresh folder of the shared workspace
and returns its result as a DataFrame."""
