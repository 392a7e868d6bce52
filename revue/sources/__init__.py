"""Reading the review feed and its resources; writing and merging stage tables."""
