"""Operators over DataFrames: projections, filters, joins, keyed tables and more."""
