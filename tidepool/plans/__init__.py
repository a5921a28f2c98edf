"""Ready-made jobs over the decoded logs.

Each job is a pair: a DataFrame-level function (composable, works on any
DataFrame with the right columns, batch or stream where noted) and a
``(spark, tables_dir)`` entry point that reads the tables and runs it.
"""
