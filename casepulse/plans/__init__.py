"""Complete jobs: each reads the input tables from a folder and runs one piece of data work.

Every job is a function ``job(spark, tables_dir, ...) -> DataFrame``. Jobs that store results
write them under the session's shared folder (``spark.checkpoint.dir``) unless given a path.
"""
