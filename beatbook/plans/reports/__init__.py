"""Standard reports: top months, day parts, victims by income and station distances."""
