"""The reports, analytics, checks, graph questions and incremental stores."""
