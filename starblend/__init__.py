"""Predict how users will rate businesses, by blending boosted trees with collaborative filtering."""

__version__ = "0.1.0"
