"""DataFrame-to-DataFrame operators: staging, models, reports, checks and analyses."""
