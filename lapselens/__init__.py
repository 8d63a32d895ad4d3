"""Customer churn and lifetime value from a retail line-item log, on Spark.

Subpackages:

- ``sources``: reading logs and delivered feed rows; versioned stored tables.
- ``functions``: column expressions and small numeric helpers (calendar
  arithmetic, pair-loss polynomials, scatter-matrix passes).
- ``operators``: DataFrame → DataFrame building blocks (windows, receipts,
  series profiles, features, labels, splits, scaling, metrics).
- ``models``: the logistic churn model, the pairwise ranker and boosted trees.
- ``plans``: the training and prediction tables, the staged model run, and
  runnable jobs over a folder of tables.
- ``streaming``: the log and the feed as Structured Streaming queries.
"""

__version__ = "0.1.0"
