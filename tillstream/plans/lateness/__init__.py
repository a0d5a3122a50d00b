"""Jobs for late and out-of-order records."""
