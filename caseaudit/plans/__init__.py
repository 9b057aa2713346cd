"""The audit and workload jobs, composed from the operators as lazy DataFrame plans."""
