"""Batch jobs. Each takes `(spark, data_dir)` and returns its result as a DataFrame.

Jobs that write output also take `output_dir`, and date-dependent jobs take `calendar`.
"""
