"""DataFrame-to-DataFrame operators of the claim and topic service."""
