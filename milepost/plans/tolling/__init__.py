"""Congestion pricing: per-minute segment tolls and per-vehicle billing."""
