"""Live reports over the intraday exports with Structured Streaming."""
