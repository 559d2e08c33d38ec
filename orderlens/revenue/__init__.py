"""Revenue over time, by category and across dimensions."""
