"""DataFrame transformations: cleaning, encoding, scoring, sampling and metrics."""
