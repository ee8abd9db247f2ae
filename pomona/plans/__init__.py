"""End-to-end jobs over a folder of input tables.

Every job takes ``(spark, tables_dir)``: the session and the folder holding the
input tables as ``<name>.parquet``. Jobs that write outputs put them below the
shared folder named by ``spark.checkpoint.dir`` and return a DataFrame read
back from what they wrote.
"""
