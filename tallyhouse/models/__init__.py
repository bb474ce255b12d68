"""Models trained on warehouse data: segmentation, classification, forecasting, anomaly scoring."""
