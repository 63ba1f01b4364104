"""salesmart: marketplace sales analytics on Spark.

Feeds land as JSON payloads, are typed and merged into history tables, and feed a
daily fact table per product, per-subject seasonal ARIMA forecasts, dashboard tables
and data-quality profiles. Every step is a DataFrame transformation; model fitting
and prediction run as grouped Arrow jobs, one group per series.
"""

__version__ = "0.1.0"
