"""Predictive models built on the warehouse tables.

Each query is a backtest: it trains on historical data and returns predictions for a past period
alongside the actual outcomes, so accuracy can be evaluated from the result. The training and
scoring functions take DataFrames, so the models can also be applied to unlabelled rows.
"""
