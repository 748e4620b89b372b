"""DataFrame-to-DataFrame transforms. Keys, thresholds and the current time are passed as arguments."""
