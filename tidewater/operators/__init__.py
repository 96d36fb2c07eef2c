"""DataFrame operators: checks, profiles, silver tables, history, reports."""
