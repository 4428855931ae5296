"""The four forecasting models and their time-based train/test splits."""
