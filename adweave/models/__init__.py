"""Models trained on the feeds."""
