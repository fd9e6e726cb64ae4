"""crease: a Spark-native ball-by-ball cricket warehouse.

Landed match and ball files become a validated star schema on Parquet, and
batting, bowling, team, venue, form, scorecard, data-quality and live-feed
questions are answered by composable DataFrame functions.
"""

from crease.warehouse import Warehouse, warehouse_from_landing

__all__ = ["Warehouse", "warehouse_from_landing"]
