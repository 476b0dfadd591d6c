"""Jobs that keep target tables up to date: the nightly marts, backfills, loads and merges."""
