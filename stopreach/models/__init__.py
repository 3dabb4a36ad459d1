"""Models fitted to the data: clusters, centres and classifiers."""
