"""Predictive models trained on historical orders."""
