"""Admissions warehouse plans: staging, dimensions, fact, mart, checks and loads."""
