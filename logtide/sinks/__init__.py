"""Table sinks: partition replacement and versioned merges."""
