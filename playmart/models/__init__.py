"""Models trained on the event log: recommendations, churn, listening patterns and anomaly detection."""
