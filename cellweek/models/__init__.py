"""Feature encoding, the three classifiers and model inspection utilities."""
