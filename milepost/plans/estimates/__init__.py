"""Approximate queries based on sketches and samples, with known error bounds."""
