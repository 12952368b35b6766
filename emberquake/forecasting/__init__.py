"""Seismic activity forecasts, returned with observed values and a naive baseline for comparison.

The catalogue is first aggregated to counts per area and period, so training cost does not
depend on the number of quakes. All features come from earlier periods to avoid data leakage.
"""
