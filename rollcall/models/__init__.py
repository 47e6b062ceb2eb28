"""Census modelling jobs: forecasting, imputation, clustering and anomaly detection.

Each job aggregates its training data into counts or sums in one pass, fits on those aggregates, and
scores with native column expressions. Training never iterates over the raw rows.
"""
