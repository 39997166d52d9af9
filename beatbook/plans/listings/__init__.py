"""Diagnostic listings that expose individual steps of the standard reports for spot checks."""
