"""surveyframe: Spark-native analytics for multi-year labour-force survey microdata.

The library merges raw survey extracts whose schemas have drifted into one typed
core table, audits their quality, computes distributions and employment rates by
region and period, segments respondents, fits and evaluates pay and status models
on time-based splits, and forecasts many rate series in parallel.

Every operator is a plain function over DataFrames or Columns, so Catalyst plans
the whole chain; Python code runs inside Spark tasks only where Spark has no
built-in (the per-series ARIMA fits).
"""

__version__ = "0.1.0"
