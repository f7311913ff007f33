"""fleetcrm: customer, lead and campaign data work for a field-service CRM on Spark.

The package is a set of DataFrame operators (``operators``), column helpers
(``functions``), table readers and writers (``sources``), whole jobs that read a
folder of tables and return a result (``plans``) and Structured Streaming jobs
(``streaming``). Every operator takes and returns DataFrames and stays lazy
unless a job has to write a new table snapshot.
"""

__all__ = ["session"]
