"""Behaviour clusters and volume forecasts against brute-force computations."""

from __future__ import annotations

import numpy as np
import pandas as pd

from chatlens import sources
from chatlens.operators.forecast import HORIZON, monthly_volume_forecast
from chatlens.plans.inputs import account_messages


def _messages(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    return account_messages(spark, root, with_names=False), sources.exports(spark, root)


def test_forecast_matches_least_squares(spark, data_dir):
    messages, exports = _messages(spark, data_dir)
    local = messages.select("account_id", "ts_local").toPandas()
    ts = pd.to_datetime(local["ts_local"])
    local["t"] = ts.dt.year * 12 + ts.dt.month - 1
    latest = exports.groupBy("account_id").agg({"requested_at": "max"}).toPandas()
    latest.columns = ["account_id", "last"]
    last = pd.to_datetime(latest["last"])
    latest["t_last"] = last.dt.year * 12 + last.dt.month - 1
    got = monthly_volume_forecast(messages, exports).toPandas()
    for account, group in local.groupby("account_id"):
        t_last = int(latest.loc[latest.account_id == account, "t_last"].iloc[0])
        t_first = int(group["t"].min())
        months = np.arange(t_first, max(t_first, t_last) + 1)
        counts = group["t"].value_counts().reindex(months, fill_value=0)
        recent = counts[counts.index < t_last] if t_first < t_last else counts
        rows = got[got.account_id == account].sort_values("horizon")
        assert list(rows["horizon"]) == list(range(1, HORIZON + 1))
        if len(recent) >= 2:
            slope, intercept = np.polyfit(recent.index.values.astype(float), recent.values.astype(float), 1)
            expected = [max(0.0, intercept + slope * (t_last + h)) for h in range(1, HORIZON + 1)]
        else:
            expected = [float(recent.mean())] * HORIZON
        assert np.allclose(rows["forecast_n"].values, expected, atol=1e-6)
