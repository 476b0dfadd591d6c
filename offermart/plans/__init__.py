"""Mart and report definitions, as DataFrames built from a `Warehouse` and `Params`.

Plans never access target tables; `offermart.jobs` writes their results.
"""
