"""DataFrame operators for history and sequence patterns, generic over key, period and measure."""
