"""Jobs built from the operators: batch replay, reports and analytics."""
