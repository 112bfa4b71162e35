"""Predefined queries over a directory of input tables.

Every query is a function ``(spark, data_dir) -> DataFrame``. Queries that run a job write its
output to a new directory under ``spark.checkpoint.dir``; to choose the output path, call the job
in ``quarterbook.plans`` or ``quarterbook.streaming`` directly.

The ``*_sql`` modules contain equivalent DuckDB SQL, which the tests use as a reference.
"""
