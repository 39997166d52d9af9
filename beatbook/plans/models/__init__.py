"""Models trained on historical reports: scoring, forecasting, ZIP clustering and crime linkage."""
