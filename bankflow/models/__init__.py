"""ML models that complement the fixed rules: fraud scoring, credit scoring, segmentation and anomaly detection."""
