"""Analyses, implemented as functions that take DataFrames and return a DataFrame.

Unless stated otherwise, ``reports`` are position reports without nulls, as returned by
``sources.tables.drop_incomplete_reports``. Reports are not deduplicated, and values outside the
documented ranges are treated like any others.
"""
