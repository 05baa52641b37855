"""Models fitted on daily station data: anomaly scores, baselines, forecasts, risk scores and clusters."""
