"""Graph analytics on transfers between accounts."""
