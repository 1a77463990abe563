"""End-to-end batch jobs, from raw tickets to stored models, metrics and predictions."""
