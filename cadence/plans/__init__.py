"""Jobs and warehouse models composed from the operators."""
