"""Structured Streaming jobs.

Each ``start_*`` function stores its checkpoint and output tables in one folder and resumes from it on restart.
Functions taking ``(spark, source)`` run a job over all available input in a data folder and return the stored result.
"""
