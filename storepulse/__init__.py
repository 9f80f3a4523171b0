"""Event analytics for a web shop on Spark: leaderboards, traffic, fraud alerts and payment reconciliation."""

__version__ = "0.1.0"
