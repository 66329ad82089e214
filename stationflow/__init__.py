"""stationflow: weather-station analytics as composable Spark DataFrame jobs.

The library loads 10-minute station readings, keeps type-2 history of the
province and station lists, builds incremental fact tables, rolls readings up
to daily means and prevailing winds, forecasts three days of temperature with
an MLlib random forest and merges forecasts with actuals into one published
product.  Every transform is a function of DataFrames; only the modules under
``stationflow.sources`` and the jobs under ``stationflow.plans`` touch storage.
"""

__all__ = ["MEASURES", "KEYS"]

from stationflow.functions.measures import KEYS, MEASURES
