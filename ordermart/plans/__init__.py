"""Multi-step jobs: the warehouse model graph, the full build with its quality gate, exports and merges."""
