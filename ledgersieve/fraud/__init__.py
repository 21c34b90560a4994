"""Model-based fraud scoring that complements the compliance rules and never overrides them."""
