"""Batch jobs on the crash register and the road network.

Each job takes ``(spark, data_dir)`` and returns its main result. Jobs that also write tables take an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Each ``*_sql`` module
is a DuckDB SQL reference implementation of the matching job module, which the tests compare against.
"""
