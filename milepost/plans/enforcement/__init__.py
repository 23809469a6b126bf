"""Speed enforcement: offence detection, repeat offenders and the impact of alternative limits."""
