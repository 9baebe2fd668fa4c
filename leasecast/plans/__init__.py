"""Batch jobs.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take
``out_dir``, under which each run gets its own subdirectory; it defaults to a new directory under
the cluster's checkpoint directory. Jobs that apply a model take ``model_dir``, either a training
job's ``out_dir`` or a single run within it; it defaults to the ``saved_*`` tables in ``data_dir``.

Each ``<name>_sql`` module holds DuckDB SQL reference implementations of the jobs in ``<name>``.
The tests compare the Spark results against them.
"""
