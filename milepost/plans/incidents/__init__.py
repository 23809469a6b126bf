"""Accident and congestion detection."""
