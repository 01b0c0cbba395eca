"""DataFrame-to-DataFrame operators: cleaning, checks, loads, reports, model."""
