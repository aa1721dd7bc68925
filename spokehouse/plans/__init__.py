"""Jobs that compose the operators: silver, gold, checks, analytics, reports, deliveries."""
