"""Load plans: the jobs that build, incrementally load and curate the star schema."""
