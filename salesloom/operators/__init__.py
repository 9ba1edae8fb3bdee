"""Distributed operators over DataFrames: keys, profiling, star schema, integrity, views and reports."""
