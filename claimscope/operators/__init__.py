"""DataFrame operators: preparation, scoring derivations and reports."""
