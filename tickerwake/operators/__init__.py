"""DataFrame -> DataFrame operators of the mention-returns computation."""
