"""Training, scoring, evaluating and monitoring the churn, demand and segment models."""
