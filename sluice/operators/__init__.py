"""DataFrame-to-DataFrame transforms used by the loads and the reports.

* :mod:`~sluice.operators.windows` -- closed and half-open time windows, N successive windows in one scan
* :mod:`~sluice.operators.mapping` -- keeping and renaming mapped columns in one step
* :mod:`~sluice.operators.versions` -- latest version per key, exact repeats, state as of a time, keyed merges
* :mod:`~sluice.operators.snapshots` -- whole-table copies: counts, differences, validity intervals
* :mod:`~sluice.operators.profiling` -- volumes, distinct counts, skew, quantiles, samples, anomalies, forecasts
* :mod:`~sluice.operators.quality` -- quarantine of unloadable rows, late arrivals, boundary duplicates
"""
