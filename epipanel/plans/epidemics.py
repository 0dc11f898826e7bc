"""Epidemic dynamics per state: reproduction number, waves, logistic fits, forecasts.

All models run on the resolved daily series of state totals, which hold one
row per state and day however large the municipal panel grows. The
reproduction number is pure window arithmetic; wave splitting, curve
fitting and forecasting work on one state's series at a time with
``applyInPandas``, so each task holds a few hundred days of one state.
"""

from __future__ import annotations

import datetime
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epipanel.functions.shipping import ship_with_tasks
from epipanel.operators.series import complete_days
from epipanel.plans.places import STATE_KEY, state_series
from epipanel.sources.tables import read_panel

# Serial interval of COVID-19: gamma distribution, mean 4.7 days, sd 2.9 days.
SERIAL_INTERVAL_MEAN = 4.7
SERIAL_INTERVAL_SD = 2.9
SERIAL_INTERVAL_DAYS = 20
# Gamma prior of the reproduction number (shape 1, scale 5) and its smoothing window.
RT_PRIOR_SHAPE = 1.0
RT_PRIOR_SCALE = 5.0
RT_WINDOW_DAYS = 7


def serial_interval_weights(mean: float = SERIAL_INTERVAL_MEAN, sd: float = SERIAL_INTERVAL_SD,
                            days: int = SERIAL_INTERVAL_DAYS) -> list[float]:
    """Discretised serial-interval distribution w_1..w_days (sums to 1)."""
    shape = (mean / sd) ** 2
    scale = sd * sd / mean

    def pdf(x: float) -> float:
        return math.exp((shape - 1) * math.log(x) - x / scale - math.lgamma(shape) - shape * math.log(scale))

    raw = [pdf(s) for s in range(1, days + 1)]
    total = sum(raw)
    return [w / total for w in raw]


def daily_state_cases(panel: DataFrame) -> DataFrame:
    """Per state and calendar day, new cases (missing days and negatives count as zero)."""
    days = complete_days(state_series(panel), STATE_KEY, values=["cases_new"])
    return days.withColumn("cases", F.greatest(F.coalesce(F.col("cases_new"), F.lit(0)), F.lit(0)).cast("double"))


def reproduction_number(panel: DataFrame, window_days: int = RT_WINDOW_DAYS) -> DataFrame:
    """Time-varying effective reproduction number per state (renewal-equation estimate).

    Infectiousness on day t is the serial-interval-weighted sum of earlier
    cases; over a sliding window, R is the posterior mean
    (a + sum cases) / (1/b + sum infectiousness) under a gamma(a, b) prior,
    with its coefficient of variation. Days before a full serial interval
    and window of history are left out.
    """
    d = daily_state_cases(panel)
    by_day = Window.partitionBy(*STATE_KEY).orderBy("report_date")
    weights = serial_interval_weights()
    lam = None
    for s, w in enumerate(weights, start=1):
        term = F.coalesce(F.lag("cases", s).over(by_day), F.lit(0.0)) * F.lit(w)
        lam = term if lam is None else lam + term
    d = d.withColumn("infectiousness", lam).withColumn("day_index", F.row_number().over(by_day))
    win = by_day.rowsBetween(-(window_days - 1), 0)
    d = d.withColumn("cases_window", F.sum("cases").over(win)).withColumn(
        "infectiousness_window", F.sum("infectiousness").over(win))
    shape = F.lit(RT_PRIOR_SHAPE) + F.col("cases_window")
    rate = F.lit(1.0 / RT_PRIOR_SCALE) + F.col("infectiousness_window")
    out = d.where(F.col("day_index") > len(weights) + window_days - 1).select(
        *STATE_KEY, "report_date", F.col("cases_window").alias("cases_7d"),
        F.col("infectiousness_window").alias("infectiousness_7d"),
        (shape / rate).alias("rt"), (F.lit(1.0) / F.sqrt(shape)).alias("rt_cv"))
    return out


WAVE_SCHEMA = ("region string, state string, wave int, start_date date, peak_date date, end_date date, "
               "peak_cases_avg7 double, wave_cases bigint")


def split_waves(dates: np.ndarray, cases: np.ndarray, min_gap_days: int = 42,
                min_prominence: float = 0.2) -> list[tuple[int, int, int]]:
    """Split a daily new-case series into waves: (start, peak, end) indices.

    The series is smoothed with a 7-day then a 14-day centred mean. Peaks
    are local maxima at least ``min_prominence`` of the highest level above
    the deepest trough that separates them from a higher peak, kept at least
    ``min_gap_days`` apart; a wave ends at the lowest point before the next
    peak.
    """
    n = len(cases)
    if n == 0:
        return []
    smooth = pd.Series(cases, dtype="float64").rolling(7, min_periods=1, center=True).mean()
    smooth = smooth.rolling(14, min_periods=1, center=True).mean().to_numpy()
    top = float(smooth.max())
    if top <= 0:
        return []  # no cases, no wave
    candidates = [i for i in range(n) if (i == 0 or smooth[i] >= smooth[i - 1])
                  and (i == n - 1 or smooth[i] > smooth[i + 1])]
    peaks: list[int] = []
    for i in sorted(candidates, key=lambda j: -smooth[j]):
        if any(abs(i - p) < min_gap_days for p in peaks):
            continue
        ok = True
        for p in peaks:
            lo, hi = sorted((i, p))
            if smooth[i] - smooth[lo:hi + 1].min() < min_prominence * top:
                ok = False
                break
        if ok:
            peaks.append(i)
    peaks.sort()
    if not peaks:
        peaks = [int(np.argmax(smooth))]
    bounds = [0]
    for a, b in zip(peaks, peaks[1:]):
        bounds.append(a + int(np.argmin(smooth[a:b + 1])))
    bounds.append(n - 1)
    waves = []
    for k, p in enumerate(peaks):
        start = bounds[k] if k == 0 else bounds[k] + 1
        end = bounds[k + 1]
        waves.append((start, p, end))
    return waves


def _waves_of_state(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("report_date")
    cases = pdf["cases"].to_numpy(dtype="float64")
    dates = pdf["report_date"].to_numpy()
    avg7 = pd.Series(cases).rolling(7, min_periods=1).mean().to_numpy()
    rows = []
    for k, (s, p, e) in enumerate(split_waves(dates, cases), start=1):
        rows.append((pdf["region"].iloc[0], pdf["state"].iloc[0], k, dates[s], dates[p], dates[e],
                     float(avg7[s:e + 1].max()), int(cases[s:e + 1].sum())))
    return pd.DataFrame(rows, columns=["region", "state", "wave", "start_date", "peak_date", "end_date",
                                       "peak_cases_avg7", "wave_cases"])


def wave_detection(panel: DataFrame) -> DataFrame:
    """Per state, its epidemic waves with start, peak and end dates."""
    d = daily_state_cases(panel).select(*STATE_KEY, "report_date", "cases")
    return d.groupBy(*STATE_KEY).applyInPandas(_waves_of_state, WAVE_SCHEMA)


LOGISTIC_SCHEMA = ("region string, state string, wave int, start_date date, end_date date, points int, "
                   "final_size double, growth_rate double, midpoint_date date, rmse double")


def _logistic_at(k: float, t: np.ndarray, y: np.ndarray) -> tuple[float, float, float, float] | None:
    """The curve (K, r, t0, rmse) of final size ``k``; None if it doesn't grow."""
    mask = y > 0
    share = y[mask] / k
    # an error in y counts 1 / (share * (1 - share)) times in the logit, most where the curve is flat
    slope, intercept = np.polyfit(t[mask], np.log(1.0 / share - 1.0), 1, w=share * (1.0 - share))
    r = -slope
    if r <= 0:
        return None
    t0 = intercept / r
    pred = k / (1.0 + np.exp(np.clip(-r * (t - t0), -700, 700)))
    return float(k), float(r), float(t0), float(np.sqrt(np.mean((pred - y) ** 2)))


def fit_logistic(t: np.ndarray, y: np.ndarray) -> tuple[float | None, float, float | None, float] | None:
    """Least-squares logistic y = K / (1 + exp(-r (t - t0))): returns (K, r, t0, rmse).

    For each candidate final size K the logit ln(K/y - 1) is linear in t, so
    r and t0 come from a weighted straight-line fit; the K with the smallest squared
    error on the original scale wins. Candidates exceed the observed total by a billionth
    of it to a million times it, and are then narrowed down around the best. The observed total
    is itself the lower bound. If the largest candidate is best, the data set no upper bound: K and t0 are None.
    """
    if (y > 0).sum() < 3:
        return None
    ymax = float(y.max())
    excess = np.geomspace(1e-9, 1e6, 301)
    for narrowing in range(4):
        fits = [_logistic_at(ymax * (1.0 + x), t, y) for x in excess]
        errors = np.array([np.inf if f is None else f[3] for f in fits])
        best = int(errors.argmin())
        if fits[best] is None:
            return None
        if narrowing == 0 and best == len(excess) - 1:
            return None, fits[best][1], None, fits[best][3]
        excess = np.geomspace(excess[max(best - 1, 0)], excess[min(best + 1, len(excess) - 1)], 21)
    return fits[best]


def _logistic_of_state(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("report_date")
    cases = pdf["cases"].to_numpy(dtype="float64")
    dates = pd.to_datetime(pdf["report_date"]).to_numpy()
    rows = []
    for k, (s, _p, e) in enumerate(split_waves(dates, cases), start=1):
        seg = cases[s:e + 1]
        y = np.cumsum(seg)
        t = np.arange(len(seg), dtype="float64")
        fit = fit_logistic(t, y)
        start = pd.Timestamp(dates[s])
        if fit is None:
            rows.append((pdf["region"].iloc[0], pdf["state"].iloc[0], k, start.date(),
                         pd.Timestamp(dates[e]).date(), len(seg), None, None, None, None))
            continue
        size, rate, t0, rmse = fit
        # A midpoint far outside the wave means the curve did not bend; it and the final size stay unknown.
        midpoint = start.date() + datetime.timedelta(days=round(t0)) if t0 is not None and abs(t0) < 3650 else None
        size = None if midpoint is None else size
        rows.append((pdf["region"].iloc[0], pdf["state"].iloc[0], k, start.date(), pd.Timestamp(dates[e]).date(),
                     len(seg), size, rate, midpoint, rmse))
    return pd.DataFrame(rows, columns=["region", "state", "wave", "start_date", "end_date", "points",
                                       "final_size", "growth_rate", "midpoint_date", "rmse"])


def logistic_growth_fit(panel: DataFrame) -> DataFrame:
    """Per state and wave, a logistic fit of cumulative cases: final size, growth rate, midpoint.

    Final size and midpoint are NULL where the cases set no bound, as in a wave that still grows exponentially.
    """
    d = daily_state_cases(panel).select(*STATE_KEY, "report_date", "cases")
    return d.groupBy(*STATE_KEY).applyInPandas(_logistic_of_state, LOGISTIC_SCHEMA)


FORECAST_SCHEMA = "region string, state string, forecast_date date, predicted double, model string"
HORIZON = 14


def _candidates(history: np.ndarray, horizon: int) -> dict[str, np.ndarray]:
    """Forecasts of the next ``horizon`` days from a daily history (oldest first)."""
    n = len(history)
    h = np.arange(1, horizon + 1)

    def back(k: int) -> np.ndarray:
        return np.array([history[n - k + ((i - 1) % k)] if n - k + ((i - 1) % k) >= 0 else 0.0 for i in h])

    last7 = history[-7:] if n else np.zeros(1)
    level7 = float(np.mean(last7)) if n else 0.0
    level14 = float(np.mean(history[-14:])) if n else 0.0
    seasonal = np.where(h <= 7, back(7), back(14))
    out = {"seasonal_naive": seasonal, "mean7": np.full(horizon, level7), "mean14": np.full(horizon, level14)}
    if n >= 28:
        recent = history[-28:]
        base = recent.mean()
        if base > 0:
            profile = np.array([recent[np.arange(28) % 7 == (j % 7)].mean() / base for j in range(7)])
            # Weekday of forecast day i matches history position n - 28 + ... with period 7.
            factors = np.array([profile[(28 + i - 1) % 7] for i in h])
            out["mean7_weekly"] = level7 * factors
            out["blend"] = 0.5 * (level7 * factors) + 0.5 * seasonal
    return out


def _forecast_state(cutoff_days: int, horizon: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        region, state = pdf["region"].iloc[0], pdf["state"].iloc[0]
        first = int(pdf["day"].iloc[0])
        if first > cutoff_days:
            return pd.DataFrame(columns=["region", "state", "forecast_date", "predicted", "model"])
        full = np.zeros(cutoff_days - first + 1)
        known = pdf[pdf["day"] <= cutoff_days]
        full[known["day"].to_numpy() - first] = known["value"].to_numpy(dtype="float64")
        candidates = _candidates(full, horizon)
        model = "blend" if "blend" in candidates else "seasonal_naive"
        preds = candidates[model]
        preds = np.maximum(np.nan_to_num(preds, nan=0.0, posinf=0.0, neginf=0.0), 0.0)
        dates = [pd.Timestamp("1970-01-01") + pd.Timedelta(days=cutoff_days + i) for i in range(1, horizon + 1)]
        return pd.DataFrame({"region": region, "state": state, "forecast_date": [d.date() for d in dates],
                             "predicted": preds, "model": model})
    return run


def case_forecast(panel: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Forecast each state's daily new cases for ``horizon`` days after the cutoff.

    The cutoff is ``horizon`` days before the latest state report; the model
    sees only rows on or before it. The forecast is an equal-weight ensemble
    of the seasonal naive forecast (same weekday one or two weeks back) and
    the last week's mean scaled by a weekday profile of the last four weeks;
    averaging the two cancels much of their independent noise. A state with
    less than four weeks of history gets the seasonal naive forecast.
    """
    s = state_series(panel).select(*STATE_KEY, "report_date", "cases_new")
    last = s.select(F.max("report_date")).first()[0]
    if last is None:
        return panel.sparkSession.createDataFrame([], FORECAST_SCHEMA).drop("model")
    cutoff_days = (last - datetime.date(1970, 1, 1)).days - horizon
    train = s.where(F.unix_date("report_date") <= cutoff_days).select(
        *STATE_KEY, F.unix_date("report_date").alias("day"),
        F.coalesce(F.col("cases_new"), F.lit(0)).cast("double").alias("value"))
    forecasts = train.groupBy(*STATE_KEY).applyInPandas(_forecast_state(cutoff_days, horizon), FORECAST_SCHEMA)
    return forecasts.select(*STATE_KEY, "forecast_date", "predicted")


def reproduction_number_job(spark: SparkSession, base: str) -> DataFrame:
    return reproduction_number(read_panel(spark, base))


def wave_detection_job(spark: SparkSession, base: str) -> DataFrame:
    return wave_detection(read_panel(spark, base))


def logistic_growth_fit_job(spark: SparkSession, base: str) -> DataFrame:
    return logistic_growth_fit(read_panel(spark, base))


def case_forecast_job(spark: SparkSession, base: str) -> DataFrame:
    return case_forecast(read_panel(spark, base))


ship_with_tasks(__name__)
