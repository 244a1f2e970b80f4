"""echoframe: survey time-series and map analytics on Spark DataFrames.

Hydro-acoustic survey platforms log echo-sounder pings and GNSS fixes.  This
library turns those tables (or the raw logger files) into analysis-ready
tables: current ping versions, positions attached by as-of or interpolated
time joins, projected grid coordinates, gap-filled time bins, descriptive
statistics, outlier rules, smoothers, hexagon map layers and reports.

Every operator is a function from DataFrame to DataFrame built from Spark
expressions, windows, joins and aggregations, so the same code runs on a
laptop sample and on a cluster.
"""

__version__ = "0.1.0"
