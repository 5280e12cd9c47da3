"""Statistical and machine learning jobs: forecasts, risk scores, profiles and thresholds."""
