"""Column-level building blocks: text normalisation, dictionary patterns and dates."""
