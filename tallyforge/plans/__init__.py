"""Pipelines built from sources and operators.

Each module has two kinds of entry point. A *job* takes input paths and an output directory and writes its tables there.
A *query* takes ``(spark, data_dir)``, reads its inputs from ``data_dir`` by standard name and returns one DataFrame.
The matching ``*_sql`` module holds the equivalent DuckDB SQL, which the tests use as a reference.
"""
