"""Zone profiling and coverage analysis."""
