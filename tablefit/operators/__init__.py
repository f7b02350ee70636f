"""Operators over DataFrames: profiling, preparation, features, models, scoring."""
