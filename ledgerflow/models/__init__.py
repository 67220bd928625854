"""Statistical models over the warehouse: scoring, segmentation and forecasting."""
