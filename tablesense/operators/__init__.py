"""Operators: DataFrame-to-DataFrame functions for profiling, quality, cleaning, KPIs,
text features, models and prediction post-processing."""
