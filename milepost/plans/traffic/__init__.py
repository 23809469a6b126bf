"""Traffic volumes and speeds by expressway, ramp, segment and lane."""
