"""Ready-made jobs over a folder of source tables, one function per job.

Each function takes a SparkSession and the folder holding the tables as
``<name>.parquet`` and returns the job's result as a DataFrame. Jobs that write
do so in a fresh run under the session's checkpoint folder and return what
they wrote, read back.
"""
