"""statline: turn landed JSON API replies into a checked basketball star schema on Spark.

The library replays an HTTP retry policy over landed reply rows, unpacks the
header-and-row result sets inside the reply bodies, types and validates the
rows, derives a team dimension, publishes players, teams and career totals
together as one snapshot, audits the published tables and reports on them.
Every step is a DataFrame transformation; nothing passes through the Spark
driver except counts and bounded samples.
"""

__all__ = ["spec"]
