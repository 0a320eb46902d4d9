"""Predictive models built on the warehouse.

Each model trains on data before a cutoff date and returns predictions for the period after it,
alongside actual outcomes where available, so every run also serves as a backtest.
"""
