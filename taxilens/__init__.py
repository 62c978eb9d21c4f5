"""taxilens: taxi trip and fare analytics as Spark DataFrame jobs.

The package joins trip and fare records, tags trip ends with borough zones,
scores route-time groups and trips for drivers, fits fare models, finds
location hotspots and publishes the reports that feed the charts.  Every
operator takes and returns DataFrames or Columns, so Catalyst plans the work
and it runs unchanged from a laptop to a large cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
