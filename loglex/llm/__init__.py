"""Operators for preparing large text collections as training data.

Each module holds one operator; ``queries`` applies them to a folder of
tables. Operators take DataFrames and column names, so they also serve as
steps of longer jobs.
"""
