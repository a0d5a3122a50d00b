"""Jobs that produce the order service's streaming outputs, individually or together."""
