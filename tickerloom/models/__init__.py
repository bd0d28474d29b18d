"""Headline scorers, the direction classifier, and the model registry."""
