"""DataFrame transformations: cleaning, exploration, encoding, scaling, splitting and metrics."""
