"""Models trained on the ledger. Predictions cover a holdout period excluded from training.

By default the holdout is the most recent period in the data, so predictions can be compared with
actual outcomes. With ``backtest=False`` a job trains on all data and predicts the following period
instead, so its actual-outcome columns contain no observations yet.
"""
