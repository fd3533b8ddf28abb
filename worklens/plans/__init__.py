"""Named jobs: each reads the tables under a folder, picks its parameters
and runs one operator.  Every job is a function ``job(spark, root)``
returning a DataFrame, so it can be scheduled, timed or compared with its
reference SQL on its own."""
