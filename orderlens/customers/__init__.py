"""Customer analytics: activity, spend, segments and cohorts."""
