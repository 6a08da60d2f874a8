"""Whole jobs over the meter tables in one folder.

Each public function takes ``(spark, folder)``, reads the tables it needs from
``folder`` and returns a DataFrame. Jobs that store outputs (featured table,
model, metrics, predictions, stream sinks) keep them under the session's
``spark.checkpoint.dir`` (see ``meterlytics.sources.storage``).
"""
