"""Jobs that detect suspicious orders and customers and evaluate the fraud rules."""
