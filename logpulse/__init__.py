"""logpulse: access-log analytics for a social site on Spark.

Raw log lines are parsed into typed request rows, and every daily site,
country, session, profile and retention metric is a DataFrame function
keyed by day, so one call serves a single day or a whole backfill.
"""

__version__ = "0.1.0"
