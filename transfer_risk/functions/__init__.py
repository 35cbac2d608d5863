"""Spark SQL expressions shared by all jobs.

Expressions are built as SQL strings. Passing a string to the JVM takes a single Py4J call, whereas
the equivalent tree of ``Column`` objects takes dozens, which adds up in plans with many features.
"""
