"""The live ball feed: Structured Streaming upsert and the scores built on it."""
