"""Jobs that compose the operators with their sources and sinks."""
