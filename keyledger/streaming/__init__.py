"""The feed jobs driven by Structured Streaming, restartable from their checkpoints."""
