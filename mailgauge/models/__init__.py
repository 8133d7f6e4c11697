"""Statistical models. Each pre-aggregates its input to counts and sums, so iterations never rescan the raw rows."""
