"""DataFrame -> DataFrame operators for rollups and time-series reports."""
