"""DataFrame-to-DataFrame operators: history, shaping, facts, generators and checks."""
