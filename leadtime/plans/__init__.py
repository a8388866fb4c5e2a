"""Batch jobs and reports.

Functions that take ``(spark, config)`` are schedulable jobs; they write their outputs to the configured work directory.
Functions that take ``(spark, source)`` are reports. Each runs one analysis on a data directory, given as a path or a
``Config``, and writes any output to a new scratch directory. Each ``*_sql`` module provides the equivalent DuckDB SQL
for the default settings.
"""
