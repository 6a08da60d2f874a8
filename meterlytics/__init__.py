"""meterlytics: Spark-native analytics for household electricity-meter readings.

The package turns raw meter exports into a cleaned, featured table of readings,
computes consumption profiles and statistics over it, fits and applies an
elastic-net demand model, and keeps the same views current over a live feed of
smart-meter messages with Structured Streaming.

Layout:

- ``functions``: column expressions (number and timestamp parsing, calendar
  features, labels).
- ``operators``: ``DataFrame -> DataFrame`` building blocks (cleaning,
  features, profiles, statistics, quality checks, corrections, modelling).
- ``sources``: readers and writers (tables, delimited exports, stored metrics
  and models).
- ``plans``: whole jobs that read the meter tables from a folder and chain the
  operators, one function per job.
- ``streaming``: Structured Streaming jobs over the smart-meter feed.
"""

__version__ = "0.2.0"
