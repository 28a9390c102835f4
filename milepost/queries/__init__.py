"""Entry points that run each analysis and job on a directory of input tables.

Each public function in these modules takes ``(spark, data_dir)`` and returns a DataFrame. Those
that write output also take an ``output_dir``, which defaults to a scratch directory that lasts for
the lifetime of the application. The ``sql`` directory defines their results in plain DuckDB SQL.
"""
