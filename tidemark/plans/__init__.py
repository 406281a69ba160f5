"""Warehouse plans: staging, the star schema, loads, checks and analyses."""
