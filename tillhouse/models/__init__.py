"""Segmentation, forecasting and recommendation models trained on sales data."""
