"""Column expressions shared by the jobs: key normalisation, month keys, quoting, draw keys."""
