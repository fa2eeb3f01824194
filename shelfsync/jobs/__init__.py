"""Job entry points. Each job reads tables from a directory and returns a DataFrame.

A job is called as ``job(spark, data_dir)``. Jobs that depend on settings also take ``settings``,
and jobs that write output take ``store_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Jobs that write return their output read back from storage.
"""
