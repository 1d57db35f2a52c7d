"""Generic operators over panels of cumulative counters (entity x date).

Operators take key, date and measure column names as arguments, so they
work on any running-total feed; only ``cumulus.plans`` knows the domain.
"""
