"""DataFrame-to-DataFrame steps of the fleet jobs; they serve batch and streaming alike."""
