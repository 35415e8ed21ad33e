"""Clustering, similarity, regression and forecasting models for context vectors and readings."""
