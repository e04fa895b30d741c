"""Structured Streaming jobs: the intake merge and per-site daily KPIs."""
