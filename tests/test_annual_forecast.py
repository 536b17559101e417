"""Annual forecasts by region, with years missing; all rates are made up."""

from surveyframe.operators.evaluate import class_report, classification_metrics
from surveyframe.operators.forecast import auto_arima_backtest_and_forecast


def test_missing_years_do_not_shift_forecasts(spark):
    rates = {"a": {2018: 50.0, 2019: 52.0, 2020: 51.0, 2021: 53.0, 2023: 54.0, 2024: 55.0}, "b": {2020: 40.0}}
    rates["c"] = {2019: 10.0, 2020: 20.0, 2022: 30.0}
    rows = [(region, year, rate) for region, own in rates.items() for year, rate in own.items()]
    series = spark.createDataFrame(rows, "REGION_CODE string, YEAR int, rate double")
    table = auto_arima_backtest_and_forecast(series, ["REGION_CODE"], "YEAR", "rate", 2022, 3).collect()
    tested = {(r.REGION_CODE, r.YEAR): r.actual for r in table if r.kind == "backtest"}
    assert tested == {("a", 2023): 54.0, ("a", 2024): 55.0}
    ahead = {r: sorted(x.YEAR for x in table if x.kind == "forecast" and x.REGION_CODE == r) for r in rates}
    assert ahead == {"a": [2025, 2026, 2027], "b": [2021, 2022, 2023], "c": [2023, 2024, 2025]}
    single = [r for r in table if r.REGION_CODE == "b"]
    assert all((r.forecast, r.lower, r.upper, r.method, r.p) == (40.0, 40.0, 40.0, "persistence", None) for r in single)
    assert all(r.lower <= r.forecast <= r.upper for r in table)
    # The filled series must give the same as one that was complete from the start.
    full = rows + [("a", 2022, 53.0), ("c", 2021, 20.0)]
    again = auto_arima_backtest_and_forecast(
        spark.createDataFrame(full, series.schema), ["REGION_CODE"], "YEAR", "rate", 2022, 3
    )
    assert sorted(map(tuple, table), key=repr) == sorted(map(tuple, again.collect()), key=repr)


def test_absent_classes_keep_their_rows(spark):
    scored = spark.createDataFrame([(1, 1), (1, 1)], "label int, prediction int")
    metrics = classification_metrics(scored, positive=1, classes=(0, 1)).first()
    assert (metrics.rows, metrics.accuracy, metrics.f1_positive, metrics.macro_f1) == (2, 1.0, 1.0, 0.5)
    report = {r["class"]: r.support for r in class_report(scored, classes=(0, 1)).collect()}
    assert report == {"0": 0, "1": 2, "macro avg": 2, "weighted avg": 2}
    none = classification_metrics(scored.limit(0), positive=1, classes=(0, 1)).first()
    assert (none.rows, none.accuracy, none.macro_f1) == (0, None, 0.0)
