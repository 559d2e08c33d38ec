"""Product analytics: revenue rankings, cancellation and return rates, and stock targets."""
