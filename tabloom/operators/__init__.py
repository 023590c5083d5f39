"""DataFrame operators: cleaning, scaling, distribution, encoding, profiling, models."""
