"""Scoring, segmentation and forecasting models, each fitted on Spark aggregates of the full dataset."""
