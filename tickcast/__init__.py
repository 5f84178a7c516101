"""tickcast: market tick analytics and forecasting on Apache Spark.

The package turns raw exchange ticker frames into a deduplicated tick table,
builds hourly and minute training series, fits one additive
trend-plus-seasonality model per symbol in parallel, stores forecasts with
last-write-wins semantics, and answers the reporting questions on top
(volatility, latest price against next forecast, directional signals and
forecast accuracy) as DataFrame functions and Spark SQL.

Layout:
    sources/    table schemas, readers and the layered (append-log) tables
    functions/  reusable column expressions (time, exact decimals, labels)
    operators/  DataFrame-to-DataFrame building blocks
    plans/      the reporting, ingest and forecasting jobs
    streaming/  Structured Streaming versions of ingest and live views
"""

__version__ = "0.1.0"
