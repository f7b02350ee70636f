"""tablefit: a rental-price model on Spark, from raw export to predictions.

It reads and validates listing exports, profiles and cleans them, splits them
reproducibly by id, builds scaled and indexed features, fits a regression
forest or a least-squares model, saves the fitted chain with its input
signature and scores price requests in batch or as a stream.
"""
