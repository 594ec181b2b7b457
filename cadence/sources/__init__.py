"""Reading inputs and writing outputs at the edges of the jobs."""
