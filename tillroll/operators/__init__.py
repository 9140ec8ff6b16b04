"""DataFrame-to-DataFrame operators over the sales star schema."""
