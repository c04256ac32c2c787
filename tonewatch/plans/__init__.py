"""Runnable jobs.

A job is a function that takes a SparkSession and the directory of input tables, and returns its result
as a DataFrame. Jobs that write tables also take ``out_dir``; without it their tables go to scratch
space and last for the lifetime of the application. Jobs that depend on the date or on what counts as
negative take ``rules``, and those that can reuse tables written by upstream jobs take ``stored``.
"""
