"""worklens: work-management analytics on Spark.

Role-scoped reports, boards, calendars and search over a task tracker's
tables; bulk judging and application of its change requests; and batch or
streaming replay of its hierarchical approval workflow.  Every operator takes
DataFrames and returns DataFrames; all heavy work runs on Spark.
"""

__version__ = "0.1.0"
