"""Named queries: functions of ``(spark, data_dir)`` that run the library against a directory of tables.

Queries that write data take an ``output`` directory, which defaults to a new directory under
``spark.checkpoint.dir``. Reusing an ``output`` updates the same tables and resumes streams from their checkpoints.
"""
