"""DataFrame transformations: cleaning, normalisation, validation and skew-resistant building blocks."""
