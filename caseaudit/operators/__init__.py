"""Generic DataFrame operators: balanced sampling, top-k per group, dynamic pivot, cap guard."""
