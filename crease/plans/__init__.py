"""Reports: lazy DataFrames over a ``Warehouse``."""
