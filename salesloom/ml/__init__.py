"""Profit classifiers: feature encoding, split, scaling, models, evaluation and scoring."""
