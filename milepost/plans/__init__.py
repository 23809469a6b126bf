"""Batch analyses of typed reports, grouped by subject.

Each analysis is a DataFrame transformation, followed by the named query that applies it to a
recorded dataset.
"""
