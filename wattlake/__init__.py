"""wattlake: Spark-native power telemetry pipelines.

Readings of whole-home meters and circuit clamps arrive as exported daily
files, hub event streams and broker messages.  The package turns them into
typed series, one-minute rollups, energy, daily and monthly reports, quality
checks and outage findings, all as DataFrame functions and Structured
Streaming jobs that Spark partitions and plans.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
