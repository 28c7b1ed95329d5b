"""Structured Streaming jobs over arriving triple lines and crawl links."""
