"""Spark ML models built on the warehouse's feature and score tables."""
