"""DataFrame -> DataFrame transforms for each stage of the mention analytics."""
