"""DataFrame transformations: cleaning, rollups, features, accuracy, policy and reports."""
