"""Jobs for customer sales reporting."""
