"""Venue register jobs, built from the operators and sources.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables accept a
``target`` folder, which defaults to a new scratch folder. Most jobs have a companion ``.sql`` file that
defines the same result in plain SQL; see :mod:`feedloom.definitions`.
"""
