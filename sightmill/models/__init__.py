"""Image feature extraction networks and the classifiers that use their features."""
