"""Structured Streaming jobs: incremental staging of arriving deliveries and live
listening views (plays per minute, deduplicated plays, visits, current users, late lines)."""
