"""Risk features for an online trading business, built as lazy Spark DataFrame jobs.

The package turns account, trade, payment, card-attempt, transfer and watch-list tables
into fraud labels, signup features, activity feature tables in several layouts, money-flow
summaries, monitoring reports and fraud scores.  Every operator takes and returns
DataFrames; reading and writing live in :mod:`riskfeatures.sources`, end-to-end jobs in
:mod:`riskfeatures.plans` and streaming jobs in :mod:`riskfeatures.streaming`.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
