"""Statistical models of customers, orders and demand.

Predictive jobs train only on orders up to a cutoff, ``holdout_days`` before the latest order, and report
the actuals from the holdout period alongside their predictions. With ``holdout_days=0``, the customer and
demand models predict beyond the end of the data.
"""
