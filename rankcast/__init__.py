"""rankcast: app-store chart rank analytics and forecasting on Spark.

The package turns raw chart scrapes and channel traffic into a clean daily
panel, encodes it for a boosted-tree rank model, re-scores history under
traffic scenarios, and forecasts every app's chart position with bounds.
Every operator is a ``DataFrame -> DataFrame`` function; the ``plans``
package wires them into jobs that read a folder of Parquet tables.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
