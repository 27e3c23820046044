"""Prediction models that are trained on ratings before scoring."""
