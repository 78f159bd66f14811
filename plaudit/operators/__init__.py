"""DataFrame -> DataFrame operators over review tables."""
