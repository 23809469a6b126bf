"""Journey analyses: trips, ramp-to-ramp flows, travel times and exit probabilities."""
