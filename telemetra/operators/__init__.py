"""DataFrame-to-DataFrame steps; each works on batch and, unless noted, streaming input."""
