"""Incident profiles by ZIP code and income, victim age and offender method."""
