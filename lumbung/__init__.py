"""lumbung: a Spark warehouse for a wholesale grocery ordering app.

It flattens the operational order and customer tables by local business day,
lands each extract as a dated Parquet batch, merges batches into staging with
deterministic upserts, and derives a star mart (an order-line fact with
customer, product, brand, principal, distributor, depot and date dimensions)
plus the reports and data checks built on it. Everything runs as DataFrame
plans, so the same code serves a laptop and a large cluster.
"""

__version__ = "0.1.0"
