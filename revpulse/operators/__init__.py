"""DataFrame-to-DataFrame operators: staging, facts, revenue, health, analyses and checks."""
