"""Forecasting, segmentation and risk models trained on the staged transactions."""
