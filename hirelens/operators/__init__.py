"""DataFrame-to-DataFrame operators over posting tables."""
