"""Reports kept current with Structured Streaming as export files arrive."""
