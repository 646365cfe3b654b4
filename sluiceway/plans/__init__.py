"""Prebuilt jobs, organized into one package per domain.

A module has up to three kinds of function:

- DataFrame-to-DataFrame transforms, which contain the business logic;
- ``run_<job>(spark, *, ...)``, an end-to-end job from sources to sinks, exposed through the CLI;
- reports ``<name>(spark, data_dir)``, which apply the transforms to a directory of ``<table>.parquet``.

Each package's ``expected_sql`` reimplements its reports in DuckDB SQL as a reference for the tests.
"""
