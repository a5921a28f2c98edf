"""tidepool: keyed event streams and changelog tables on Apache Spark.

The library is a set of DataFrame-to-DataFrame functions (usable with
``df.transform``) that serve batch and Structured Streaming alike:
sources and sinks for keyed record logs, routing, changelog tables with
deletes, interval / as-of / table joins, keyed and running aggregates,
time windows with late-data rules, custom per-key state, and ready-made
jobs for retail, sales, employee, score, web and survey data.
"""

__all__ = ["session", "schemas"]
