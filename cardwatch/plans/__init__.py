"""End-to-end jobs that combine the loads, the mart and the rules."""
