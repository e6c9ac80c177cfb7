"""Fraud models: a distributed isolation forest, a class-weighted random forest
classifier and their evaluation metrics."""
