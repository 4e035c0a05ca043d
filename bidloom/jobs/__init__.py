"""Job entry points. Each reads its input paths, writes its output and returns the result DataFrame."""
