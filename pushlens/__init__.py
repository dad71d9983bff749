"""pushlens: push-alert attribution and engagement analytics on Spark.

The library answers one question at scale: for each push alert that was sent,
what did the people who opened it do in the app?  It matches an alert
performance table to a clickstream hit log on normalised message text, day and
device platform, reports opens, visitors, visits, page views and video
consumption per alert, keeps a day-partitioned metrics table current, and
audits the text-encoding problems that make matches fail.

Every job is a composition of DataFrame operations built from Spark's own
functions, so Catalyst plans and Tungsten runs all of the work on executors.
"""

__all__ = ["sources", "functions", "operators", "plans", "sinks", "streaming"]
