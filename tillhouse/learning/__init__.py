"""Machine learning on warehouse data: segmentation, recommendations, forecasting and scoring."""
