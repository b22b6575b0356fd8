"""Planning helpers shared by operators: session settings, ordered scans, skew-safe joins."""
