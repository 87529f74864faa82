"""Predefined plans that run each job and analysis against a dataset directory.

Each plan takes ``(spark, data_dir)`` and returns a DataFrame whose timestamps are UTC wall-clock times.
Plans that write tables use their own scratch directory and never modify the dataset.
A ``.sql`` file with the plan's name, next to the code, defines the expected result in DuckDB SQL.
"""
