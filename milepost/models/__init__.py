"""Models fitted on position reports: forecasts, vehicle classes and traffic baselines."""
